"""Exact substring deduplication of a corpus using distributed suffix trees.

The suffix tree of a corpus is too large for one machine, but its subtrees are independent. Suffixes
are partitioned by prefix, frequent prefixes are extended until each partition fits in memory, and
each task builds the subtrees for its prefixes (Mansour et al., VLDB 2011). An internal node at
window depth marks a duplicate window, and merging the leaves of such nodes yields the maximal
duplicate spans of each document.

Suffixes are truncated to the window length. Those that winnowing proves unique are leaves above
that depth and are not shuffled. Hashes are used only for partitioning and pruning; the trees
compare the actual words.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cubewright.llm.batches import (
    Columns,
    TokenizedTexts,
    hash_ngrams,
    to_list_array,
    map_groups,
    map_text_batches,
    sizes_to_offsets,
    run_start_mask,
)
from cubewright.llm.collisions import Entries, find_colliding_entries
from cubewright.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    document_sort_key,
    shuffle_partitions,
    bloom_filter_join,
)
from cubewright.operators.joins import join_on
from cubewright.scratch import materialise, materialised

PASSAGE_WINDOWS = 2_000
# Suffix groups and shuffle waves below these sizes are not worth splitting.
SMALL_GROUP, SMALL_WAVE_BYTES = 1_000, 1 << 26
# Maximum number of hot prefixes per prefix length, which bounds the broadcast size.
MAX_HOT_COUNTERS = 1 << 15


def dedup_substrings(
    docs: DataFrame, window: int = 20, group_size: int = 30_000
) -> DataFrame:
    """Remove word sequences that already occur earlier in the corpus.

    Returns `doc_id`, `n_words`, `n_removed`, the `removed` spans and the remaining `text` per row.

    Text is split on ASCII whitespace. A word is removed if it falls in a `window` of words that
    also occurs earlier, either in a document with a smaller id or in the same document. Spans are
    zero-based, end-exclusive word indices. The remaining words are joined by single spaces, so null
    text becomes an empty string. Each prefix is limited to roughly `group_size` suffixes.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = select_keyed_texts(docs)
    repeated_windows = _repeated_windows(texts, window, group_size)
    return map_text_batches(
        join_on(texts, repeated_windows, DOC_KEY, "left", nulls_match=True),
        partial(_remove_spans, window=window),
        "doc_id long, n_words long, n_removed long, removed array<struct<start int, end int>>,"
        " text string",
    )


@materialised
def _repeated_windows(texts: DataFrame, window: int, group_size: int) -> DataFrame:
    """Return the `runs` of windows that have an earlier occurrence, grouped by document key."""
    corpus_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passages = _passages(texts, window, corpus_bytes)
    first_seen = passages.groupBy("passage", "offsets", "length").agg(
        F.min(document_sort_key("start")).alias("at")
    )
    distinct_passages = materialise(
        first_seen.select("at.*", "passage", "offsets", "length"), "passages"
    )
    duplicate_passages = passages.join(
        distinct_passages, ["text_key", "start"], "left_anti"
    )

    sizes = distinct_passages.agg(
        F.sum("length"), F.sum(F.octet_length("passage"))
    ).first()
    n_suffixes, passage_bytes = (size or 0 for size in sizes)
    capacity = min(
        group_size, max(n_suffixes // shuffle_partitions(texts), SMALL_GROUP)
    )
    suffixes = _assign_prefixes(
        _generate_suffixes(distinct_passages, window), n_suffixes, window, capacity
    )
    # Suffixes overlap, so shuffle them in waves of at most about twice the corpus size. Assign waves
    # by byte length, which is equal for equal suffixes and known before extracting the substring.
    n_waves = math.ceil(
        (passage_bytes * window + 1) / max(2 * corpus_bytes, SMALL_WAVE_BYTES)
    )
    n_groups = 2 * n_suffixes // (capacity * n_waves) + 1
    groups = suffixes.withColumn("group", F.pmod("prefix", F.lit(n_groups)))
    leaves = reduce(
        DataFrame.union,
        (
            _deep_leaves(groups.where(F.col("size") % n_waves == wave), window)
            for wave in range(n_waves)
        ),
    )

    rank_window = Window.partitionBy("contested").orderBy(document_sort_key("start"))
    ranked = leaves.dropna(subset="contested").withColumn(
        "rank", F.row_number().over(rank_window)
    )
    duplicate_windows = leaves.where(F.isnull("contested")).union(
        ranked.where("rank > 1").drop("rank")
    )
    runs = duplicate_passages.select(*DOC_KEY, "start", "length").union(
        duplicate_windows.select(*DOC_KEY, "start", F.lit(1))
    )
    return runs.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "length")).alias("runs")
    )


@materialised
def _passages(texts: DataFrame, window: int, corpus_bytes: int) -> DataFrame:
    """Return the passages whose windows may be duplicates because their anchor hashes collide."""
    anchors = find_colliding_entries(
        texts,
        partial(_compute_anchors, window=window),
        {"text_key": "long", "start": "int", "length": "int"},
        expected=corpus_bytes // (2 * window),
    )
    runs = anchors.groupBy("text_key").agg(
        F.collect_set(F.struct("start", "length")).alias("runs")
    )
    return map_text_batches(
        bloom_filter_join(texts, materialise(runs, "anchors"), "text_key"),
        partial(_extract_passages, window=window),
        "doc_id long, text_key long, start int, length int, passage string, offsets array<int>",
    )


def _compute_anchors(batch: pa.RecordBatch, window: int) -> Entries:
    """Return each window's anchor (minimum n-gram hash), once per run of windows that share it."""
    words = TokenizedTexts.of(batch["text"])
    row_indices = words.owners()
    ngram_size = math.ceil(window * 0.4)
    ngram_hashes = hash_ngrams(
        np.append(words.hashes(), np.zeros(window, np.uint64)), ngram_size
    )
    starts = np.flatnonzero(
        np.arange(len(row_indices)) + window <= words.offsets[row_indices + 1]
    )
    anchors = (
        starts
        + sliding_window_view(ngram_hashes, window - ngram_size + 1).argmin(axis=1)[
            starts
        ]
    )
    run_starts = np.flatnonzero(run_start_mask(anchors))
    row_indices = row_indices[starts[run_starts]]
    return ngram_hashes[anchors[run_starts]], {
        "text_key": batch["text_key"].to_numpy()[row_indices],
        "start": starts[run_starts] - words.offsets[row_indices],
        "length": np.diff(run_starts, append=len(starts)),
    }


def _extract_passages(batch: pa.RecordBatch, window: int) -> Columns:
    """Extract the text covered by each span of windows, with the byte offset of each word in it."""
    words = TokenizedTexts.of(batch["text"])
    spans = zip(
        *_mask_to_spans(words, _coverage_mask(words, batch["runs"], overhang=0))
    )
    chunks = [
        (start, min(span_end - start, PASSAGE_WINDOWS))
        for span_start, span_end in spans
        for start in range(span_start, span_end, PASSAGE_WINDOWS)
    ]
    starts, lengths = np.array(chunks, np.int64).reshape(-1, 2).T
    row_indices = np.searchsorted(words.offsets, starts, "right") - 1
    word_counts = lengths + window - 1
    bounds = sizes_to_offsets(word_counts)
    passage_words = words.values.take(
        np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], word_counts)
    )
    byte_offsets = sizes_to_offsets(pc.binary_length(passage_words).to_numpy() + 1)
    return {
        "doc_id": batch["doc_id"].take(row_indices),
        "text_key": batch["text_key"].take(row_indices),
        "start": starts - words.offsets[row_indices],
        "length": lengths,
        "passage": TokenizedTexts(passage_words, bounds).joined(),
        "offsets": [
            (byte_offsets[lo : hi + 1] - byte_offsets[lo]).astype(np.int32)
            for lo, hi in zip(bounds, bounds[1:])
        ],
    }


def _generate_suffixes(passages: DataFrame, window: int) -> DataFrame:
    """Return one row per `suffix` with its position, byte `size` and prefix hash at each depth."""
    offsets = F.col("offsets")
    word_index = F.col("word")

    def prefix_size(depth: int) -> Column:
        return offsets[word_index + min(depth, window)] - offsets[word_index] - 1

    def extract_prefix(depth: int) -> Column:
        return F.substring("bytes", offsets[word_index] + 1, prefix_size(depth))

    prefix_hashes = {
        name: F.xxhash64(extract_prefix(depth))
        for name, depth in _prefix_depths(window).items()
    }
    columns = {
        "start": F.col("start") + word_index,
        "size": prefix_size(window),
        **prefix_hashes,
    }
    return (
        passages.withColumn("bytes", F.col("passage").cast("binary"))
        .withColumn("word", F.explode(F.sequence(F.lit(0), F.col("length") - 1)))
        .withColumns(columns)
        .select(
            *DOC_KEY, *columns, extract_prefix(window).cast("string").alias("suffix")
        )
    )


def _prefix_depths(window: int) -> dict[str, int]:
    return {
        f"prefix{level}": 2**level for level in range((window - 1).bit_length() + 1)
    }


def _assign_prefixes(
    suffixes: DataFrame, total: int, window: int, capacity: int
) -> DataFrame:
    """Assign each suffix the hash of its shortest `prefix` shared by at most `capacity` suffixes.

    A single pass counts prefixes of all lengths in hashed counters, which can only overcount. Hot
    prefixes are doubled in length. A full window that is still hot is salted and flagged `crowded`.
    If the corpus would have too many hot prefixes, each subtree is split into slices instead.
    """
    depths = _prefix_depths(window)
    n_slices = total // (MAX_HOT_COUNTERS * capacity) + 1
    n_counters = 8 * len(depths) * (total // (capacity * n_slices) + 1)
    shortest_prefix, *longer_prefixes = map(F.col, depths)
    counter = F.pmod("prefix", F.lit(n_counters)).alias("counter")

    prefixes = suffixes.select(
        F.explode(F.array(shortest_prefix, *longer_prefixes)).alias("prefix")
    )
    counts = (
        prefixes.groupBy(counter).count().where(F.col("count") > capacity * n_slices)
    )
    hot_counters = F.broadcast(materialise(counts, "prefixes"))
    is_hot = F.isnotnull("count")
    salt = F.pmod(F.xxhash64("text_key", "start"), F.ceil(F.col("count") / capacity))
    assigned = suffixes.withColumn("prefix", shortest_prefix)
    for next_prefix in (*longer_prefixes, F.xxhash64("prefix", salt)):
        with_counts = assigned.select("*", counter).join(
            hot_counters, "counter", "left"
        )
        prefix = F.when(is_hot, next_prefix).otherwise(F.col("prefix")).alias("prefix")
        assigned = with_counts.select(
            *suffixes.columns, prefix, is_hot.alias("crowded")
        )
    return assigned.withColumn(
        "prefix", F.xxhash64("prefix", F.crc32("suffix") % n_slices)
    )


@materialised
def _deep_leaves(groups: DataFrame, window: int) -> DataFrame:
    schema = "doc_id long, text_key long, start int, contested string"
    suffixes = groups.select(*DOC_KEY, "start", "suffix", "crowded", "group")
    return map_groups(
        suffixes, "group", partial(_expand_subtrees, window=window), schema
    )


def _expand_subtrees(suffixes: pa.Table, window: int) -> pa.Table:
    """Build a group's subtrees top-down and return all but the first leaf of each full-depth node.

    For a node salted across groups, the first leaf is also returned, with its text in `contested`.
    """
    suffixes = suffixes.sort_by(
        [(name, "ascending") for name in (*DOC_KEY, "start")]
    ).combine_chunks()
    encoded_words = pc.split_pattern(
        suffixes["suffix"].chunk(0), " "
    ).values.dictionary_encode()
    paths = encoded_words.indices.to_numpy().reshape(-1, window)
    is_salted = suffixes["crowded"].to_numpy()
    leaves = np.arange(len(paths))
    nodes = np.zeros(len(paths), np.int64)
    for depth in range(window):
        nodes = pd.factorize(
            nodes * len(encoded_words.dictionary) + paths[leaves, depth]
        )[0]
        is_internal = (np.bincount(nodes)[nodes] > 1) | is_salted[leaves]
        leaves = leaves[is_internal]
        nodes = nodes[is_internal]
    is_duplicate = pd.Series(nodes).duplicated().to_numpy()
    output_mask = is_duplicate | is_salted[leaves]
    selected = suffixes.take(leaves[output_mask])
    contested = pc.if_else(is_duplicate[output_mask], None, selected["suffix"])
    return selected.select([*DOC_KEY, "start"]).append_column("contested", contested)


def _remove_spans(batch: pa.RecordBatch, window: int) -> Columns:
    words = TokenizedTexts.of(batch["text"])
    is_removed = _coverage_mask(words, batch["runs"], overhang=window - 1)
    remaining_words = words.only(~is_removed)
    starts, ends = _mask_to_spans(words, is_removed)
    span_offsets = np.searchsorted(starts, words.offsets)
    text_starts = np.repeat(words.offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return {
        "n_words": words.counts(),
        "n_removed": words.counts() - remaining_words.counts(),
        "removed": to_list_array(span_offsets, spans),
        "text": remaining_words.joined(),
    }


def _coverage_mask(
    words: TokenizedTexts, runs: pa.ListArray, overhang: int
) -> np.ndarray:
    """Return a mask of the words in each text's runs, extending each run by `overhang` words."""
    flat_runs = runs.flatten()
    n_words = len(words.values)
    starts = (
        flat_runs.field("start").to_numpy()
        + words.offsets[runs.value_parent_indices().to_numpy()]
    )
    ends = starts + flat_runs.field("length").to_numpy() + overhang
    deltas = np.bincount(starts, minlength=n_words + 1) - np.bincount(
        ends, minlength=n_words + 1
    )
    return deltas[:n_words].cumsum() > 0


def _mask_to_spans(
    words: TokenizedTexts, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each maximal run of true values, split at text boundaries."""
    run_starts = np.flatnonzero(run_start_mask(mask) | run_start_mask(words.owners()))
    return (
        run_starts[mask[run_starts]],
        np.append(run_starts, len(mask))[1:][mask[run_starts]],
    )
