"""Corpus-wide removal of exact and near-duplicate lines. No Python code runs on executors.

Each line gets a one-permutation MinHash signature of its character shingles. Lines that share an
LSH band become candidate pairs, are verified by exact Jaccard similarity, and are merged into
connected components with union-find. LSH recall is about 97% at a similarity of 0.8 and 99.9% at
0.9. Very short lines fill few bins, so recall at 0.8 drops to 93% for 27 characters and 76% for 17.

Lines and shingles are identified by 64-bit hashes. Characters above U+FFFF count as two.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubewright.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    bind_once,
    prevent_inlining,
    document_sort_key,
    bloom_filter_join,
    join_results,
)
from cubewright.llm.linking import (
    TokenSets,
    threshold_to_fraction,
    find_similar_components,
)
from cubewright.scratch import materialise, materialised

# The top five bits of a shingle's 32-bit hash select one of 32 bins; the rest order it in the bin.
BANDS, BINS, ORDER_BITS = 8, 32, 27
# Densification block size. Empty bins are filled from their own block, then from its paired block.
NEIGHBOURS = 4
# Each bin's minimum is almost always among a line's N smallest hashes.
MINHASH_CANDIDATES = 80
# A line whose candidate hashes fill fewer bins is repetitive, so it is rehashed with all shingles.
MIN_FILLED_BINS = 22

_WHITE_SPACE = " \t\n\v\f\r"


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, shingle_chars: int = 8
) -> DataFrame:
    """Return each row's `doc_id`, `n_lines`, `n_removed`, and deduplicated `text`.

    In each component of similar lines, the first by `doc_id` and line number is kept. Lines shorter
    than a shingle only match exact duplicates. Blank lines are always kept. Null text stays null
    and has zero lines.
    """
    cleaned = _remove_duplicate_lines(docs, threshold, shingle_chars)
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def drop_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, shingle_chars: int = 8
) -> DataFrame:
    """Deduplicate text as in `dedup_lines`, dropping documents that this reduces to blank lines."""
    cleaned = _remove_duplicate_lines(docs, threshold, shingle_chars)
    has_content = F.isnull("removed") | ~_is_blank(F.col("text"))
    updated_row = F.col("row").withField("text", F.col("text")).alias("row")
    return cleaned.where(has_content).select(updated_row).select("row.*")


def _remove_duplicate_lines(docs: DataFrame, threshold: float, width: int) -> DataFrame:
    joined = join_results(
        docs,
        _removed_lines(
            select_keyed_texts(docs), threshold_to_fraction(threshold), width
        ),
    )
    lines = F.col("lines")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "removed"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda index: lines[index]), "\n"
    )
    return joined.withColumn("lines", F.split("row.text", "\n")).withColumns(
        {
            "n_lines": F.coalesce(F.array_size(lines), F.lit(0)),
            "n_removed": F.coalesce(F.array_size("removed"), F.lit(0)),
            "text": prevent_inlining(
                F.when(F.isnull("removed"), F.col("row.text")).otherwise(deduped_text)
            ),
        }
    )


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(_WHITE_SPACE)) == ""


@materialised
def _removed_lines(texts: DataFrame, threshold: Fraction, width: int) -> DataFrame:
    """Return the line numbers to remove per document key: all but the first of each component."""
    lines = (
        texts.select(
            *DOC_KEY, F.posexplode(F.split("text", "\n")).alias("number", "line")
        )
        .where(~_is_blank(F.col("line")))
        .withColumn("node", F.xxhash64("line"))
    )
    signatures = _signatures(lines, width, MINHASH_CANDIDATES)
    members = _bucket_members(lines, signatures, width)
    occurrences = _contested_places(lines, signatures, members)
    candidates = materialise(
        occurrences.select("node", "item").dropna().distinct(), "lines"
    )
    shingle_sets = TokenSets(
        candidates, threshold, partial(_hash_shingles, width=width)
    )
    roots = find_similar_components(
        members, members.select("bucket", "node"), shingle_sets
    )

    components = occurrences.join(roots, "node", "left").groupBy(
        F.coalesce("root", "node")
    )
    first_occurrences = components.agg(
        F.min(document_sort_key("number")).alias("first")
    ).select("first.*")
    duplicates = occurrences.join(
        first_occurrences, ["text_key", "number"], "left_anti"
    )
    return duplicates.groupBy(*DOC_KEY).agg(F.collect_set("number").alias("removed"))


@materialised
def _contested_places(
    lines: DataFrame, signed: DataFrame, members: DataFrame
) -> DataFrame:
    """Return all occurrences of repeated or bucketed lines, with the latter's text as `item`."""
    repeated = signed.where("places > 1").select(
        "node", F.lit(False).alias("in_bucket")
    )
    nodes = repeated.union(members.select("node", F.lit(True))).groupBy("node")
    candidate_nodes = materialise(
        nodes.agg(F.max("in_bucket").alias("in_bucket")), "nodes"
    )
    item = F.when(F.col("in_bucket"), F.col("line")).alias("item")
    return bloom_filter_join(lines, candidate_nodes, "node").select(
        *DOC_KEY, "number", "node", item
    )


@materialised
def _bucket_members(lines: DataFrame, signed: DataFrame, width: int) -> DataFrame:
    """Bucket lines that share an LSH band. Bands with identical members merge into one `bucket`."""
    sparse_lines = bloom_filter_join(
        lines.select("node", "line"), signed.where("thin"), "node", "left_semi"
    )
    signed = signed.where("not thin").union(_signatures(sparse_lines.distinct(), width))
    bands = signed.select("node", F.explode(F.array("bands.*")).alias("band"))
    buckets = bands.groupBy("band").agg(
        F.bit_xor("node").alias("bucket"), F.count("*").alias("size")
    )
    shared_buckets = materialise(buckets.where(F.col("size") > 1), "buckets")
    return (
        bloom_filter_join(bands, shared_buckets, "band")
        .select("bucket", "size", "node")
        .distinct()
    )


@materialised
def _signatures(
    lines: DataFrame, width: int, contenders: int | None = None
) -> DataFrame:
    """Compute each line's hashed `bands`, occurrence count `places`, and `thin` flag.

    If `contenders` is set, only about that many of the smallest hashes are used, and `thin` flags
    lines where they fill too few bins. Empty bins take a neighbouring bin's minimum
    (densification), so short lines need no special case.
    """
    bin_range = 1 << ORDER_BITS
    units = F.col("units")
    hash_cutoff = (
        F.lit(2.0 * contenders * bin_range) / F.length(units)
        if contenders
        else F.lit(bin_range)
    )
    # spark_partition_id() blocks predicate pushdown, which would hash each shingle twice.
    shingle_hash = F.hash(
        _shingle(units, F.col("start"), width)
    ) + F.spark_partition_id().bitwiseAND(0)
    hashes = (
        lines.select("node", _code_units(F.col("line")).alias("units"))
        .select(
            "node",
            "units",
            F.least(hash_cutoff, F.lit(bin_range)).cast("int").alias("ceiling"),
        )
        .select("*", F.explode(_shingle_starts(units, width)).alias("start"))
        .select(
            "node",
            "ceiling",
            shingle_hash.alias("hash"),
            (F.col("start") == 1).alias("is_first"),
        )
        # Always keep the first shingle, so lines with no hash below the cutoff are not lost.
        .where(
            (F.col("hash").bitwiseAND(bin_range - 1) < F.col("ceiling"))
            | F.col("is_first")
        )
    )
    bins = [f"bin{index}" for index in range(BINS)]
    bin_mins = (
        _densified_bin_min(index).alias(name) for index, name in enumerate(bins)
    )
    filled_flags = (
        F.shiftright(name, ORDER_BITS).eqNullSafe(-BINS // 2) for name in bins
    )
    n_filled = sum(flag.cast("int") for flag in filled_flags)
    densified = [
        F.coalesce(bins[index], bins[index ^ NEIGHBOURS]) for index in range(BINS)
    ]
    bands = (
        F.xxhash64(F.lit(band), *(densified[index] for index in _band_bins(band)))
        for band in range(BANDS)
    )
    is_sparse = (F.col("ceiling") < bin_range) & (n_filled < MIN_FILLED_BINS)
    n_occurrences = F.count_if("is_first").alias("places")
    signatures = hashes.groupBy("node", "ceiling").agg(n_occurrences, *bin_mins)
    return signatures.select(
        "node", "places", F.struct(*bands).alias("bands"), is_sparse.alias("thin")
    )


def _densified_bin_min(index: int) -> Column:
    """Return a bin's minimum `hash`, falling back to its nearest neighbour if it is empty.

    XORing the top bits makes this bin sort first. The filter skips updates outside the block.
    """
    xor_mask = (index - BINS // 2) << ORDER_BITS
    block = f"shiftrightunsigned(hash, {ORDER_BITS}) & {-NEIGHBOURS}"
    return F.expr(
        f"min(hash ^ int({xor_mask})) FILTER (WHERE {block} = {index & -NEIGHBOURS})"
    )


def _band_bins(band: int) -> list[int]:
    """Select one bin from each quarter of the signature by rotating the band's three bits.

    Neighbouring bins often hold the same shingle, so the rotation ensures that no two bands are
    neighbours in every quarter.
    """
    repeated_bits = band << 3 | band
    return [
        BANDS * quarter + (repeated_bits >> quarter) % BANDS
        for quarter in range(BINS // BANDS)
    ]


def _hash_shingles(line: Column, width: int) -> Column:
    return bind_once(
        _code_units(line),
        lambda units: F.transform(
            _shingle_starts(units, width),
            lambda start: F.xxhash64(_shingle(units, start, width)),
        ),
    )


def _code_units(line: Column) -> Column:
    """Encode as two-byte code units, so shingles can be sliced without scanning from the start."""
    return F.encode(line, "UTF-16BE")


def _shingle_starts(units: Column, width: int) -> Column:
    return F.sequence(
        F.lit(1), F.greatest(F.length(units) - 2 * width + 1, F.lit(1)), F.lit(2)
    )


def _shingle(units: Column, start: Column, width: int) -> Column:
    return F.substring(units, start, 2 * width)
