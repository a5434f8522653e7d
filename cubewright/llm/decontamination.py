"""Detect benchmark passages in training documents by winnowing, without Python UDFs.

Both sides keep the minimum k-gram hash of each sliding window (Schleimer, Wilkerson and Aiken,
SIGMOD 2003). Equal windows have the same minimum hash, so joining on these fingerprints has no
false negatives. Each match is then expanded to its surrounding windows, which are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubewright.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    bind_once,
    split_normalised_words,
    bloom_filter_join,
    exclude_documents,
)
from cubewright.operators.joins import join_on
from cubewright.scratch import materialise, materialised

NGRAM_SIZE = 5


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_hit`, matched `spans` and sorted `item_ids`.

    `benchmark` has `item_id` and `text` columns. Matching ignores ASCII punctuation and ASCII case.
    A word is a hit if it is part of a match with `window` consecutive words of an item, or with an
    entire shorter item. Spans are zero-based word offsets with an exclusive end. Items without
    words never match. Items with a null id can match but are omitted from `item_ids`.
    """
    texts = select_keyed_texts(docs)
    matches = _findings(texts, benchmark, window)
    word_counts = texts.select(
        *DOC_KEY, F.size(split_normalised_words("text")).cast("long").alias("n_words")
    )
    array_cols = (
        F.coalesce(name, F.array().cast(matches.schema[name].dataType)).alias(name)
        for name in ("spans", "item_ids")
    )
    return join_on(word_counts, matches, DOC_KEY, "left", nulls_match=True).select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), *array_cols
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of `docs` for which `find_contamination` finds no match."""
    return exclude_documents(
        docs, _findings(select_keyed_texts(docs), benchmark, window)
    )


@materialised
def _findings(texts: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window has at least one word")
    tokenized = benchmark.select(
        "item_id", split_normalised_words("text").alias("words")
    )
    length = F.least(F.size("words"), F.lit(window)).alias("length")
    items = materialise(
        tokenized.where(F.array_size("words") > 0).select("*", length), "items"
    )
    all_starts = F.sequence(F.lit(0), F.size("words") - F.col("length"))
    item_windows = (
        items.select("item_id", _windows(all_starts, window)).drop("start").distinct()
    )

    candidates = bloom_filter_join(texts, _hits(texts, items, window), "text_key")
    doc_windows = candidates.withColumn("words", split_normalised_words("text")).select(
        *DOC_KEY, "length", _windows(F.col("starts"), window)
    )
    grouped = doc_windows.join(materialise(item_windows, "windows"), "window").groupBy(
        *DOC_KEY
    )
    matches = grouped.agg(
        F.collect_set(F.struct("start", "length")).alias("windows"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    positions = F.transform(
        "windows", lambda w: F.sequence(w.start, w.start + w["length"] - 1)
    )
    hit = F.col("hit")
    starts = F.filter(hit, lambda pos, i: ~F.get(hit, i - 1).eqNullSafe(pos - 1))
    ends = F.filter(hit, lambda pos, i: ~F.get(hit, i + 1).eqNullSafe(pos + 1))
    spans = F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end"))
    )
    return matches.withColumn(
        "hit", F.sort_array(F.array_distinct(F.flatten(positions)))
    ).select(
        *DOC_KEY,
        F.size(hit).cast("long").alias("n_hit"),
        spans.alias("spans"),
        "item_ids",
    )


@materialised
def _hits(texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Return the `starts` of windows with a matching fingerprint, per document and window `length`.

    Short items need windows of their own length, so documents are winnowed at each distinct length.
    """
    lengths = sorted(
        row.length for row in items.select("length").distinct().collect()
    ) or [window]
    winnowed = [(length, _winnow(F.col("words"), length)) for length in lengths]
    fingerprint = F.xxhash64("length", F.shiftright("mark", 32)).alias("fingerprint")

    item_hashes = F.coalesce(
        *(F.when(F.col("length") == n, hashes) for n, hashes in winnowed)
    )
    item_fingerprints = (
        items.select("length", F.explode(item_hashes).alias("mark"))
        .select(fingerprint)
        .distinct()
    )
    per_length = (
        F.struct(F.lit(n).alias("length"), hashes.alias("marks"))
        for n, hashes in winnowed
    )
    doc_fingerprints = (
        texts.select("text_key", split_normalised_words("text").alias("words"))
        .select("text_key", "words", F.size("words").alias("n_words"))
        .select("text_key", "n_words", F.inline(F.array(*per_length)))
        .select("text_key", "n_words", "length", F.explode("marks").alias("mark"))
        .withColumn("fingerprint", fingerprint)
    )
    matches = bloom_filter_join(
        doc_fingerprints,
        materialise(item_fingerprints, "fingerprints"),
        "fingerprint",
        "left_semi",
    )
    pos = F.col("mark").bitwiseAND(2**32 - 1).cast("int")
    min_start = F.greatest(
        pos - F.greatest(F.col("length") - NGRAM_SIZE, F.lit(0)), F.lit(0)
    )
    max_start = F.least(pos, F.col("n_words") - F.col("length"))
    candidates = matches.select(
        "text_key", "length", F.explode(F.sequence(min_start, max_start)).alias("start")
    )
    return candidates.groupBy("text_key", "length").agg(
        F.collect_set("start").alias("starts")
    )


def _winnow(words: Column, length: int) -> Column:
    """Return the minimum k-gram hash of each window of `length` words.

    Each value packs the hash into the high 32 bits and its position into the low 32 bits.
    """
    k = min(length, NGRAM_SIZE)

    def hash_with_position(pos: Column) -> Column:
        hashed = F.hash(*(words[pos + offset] for offset in range(k)))
        return F.shiftleft(hashed.cast("long"), 32) + pos

    def select_minima(hashes: Column) -> Column:
        def min_at(pos: Column) -> Column:
            return F.least(*(hashes[pos + offset] for offset in range(length - k + 1)))

        return F.array_distinct(
            F.transform(F.sequence(F.lit(0), F.size(words) - length), min_at)
        )

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - k), hash_with_position)
    return F.when(
        F.size(words) >= length,
        bind_once(hashes, select_minima) if length > k else hashes,
    )


def _windows(starts: Column, max_length: int) -> Column:
    """Explode `starts` into `start` and `window` text, using the `words` and `length` columns."""

    def build_window(start: Column) -> Column:
        words = (
            F.when(F.col("length") > n, F.col("words")[start + n])
            for n in range(max_length)
        )
        return F.struct(start.alias("start"), F.concat_ws(" ", *words).alias("window"))

    return F.inline(F.transform(starts, build_window))
