"""An exact Jaccard self-join on word shingles, based on the pigeonhole principle.

Similar sets differ in few tokens. The token universe is partitioned into segments, with more
segments for larger sets, so two similar sets must be equal or one deletion apart in some segment.
Each set probes its lowest-cost segments, and every candidate pair is verified against the full sets
(Deng, Li, Wen and Feng, VLDB 2015). Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubewright.llm.batches import (
    Columns,
    TokenizedTexts,
    hash_ngrams,
    map_text_batches,
    run_start_mask,
)
from cubewright.llm.collisions import Entries, find_colliding_entries
from cubewright.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    document_sort_key,
    bloom_filter_join,
    join_results,
    exclude_documents,
)
from cubewright.llm.linking import (
    TokenSets,
    threshold_to_fraction,
    find_similar_components,
)
from cubewright.scratch import materialise, materialised

# Extra segments beyond the required number, so that a set can skip those dominated by boilerplate.
SPARE_SEGMENT_FRACTION = 0.15
# Empty segments match across unrelated sets, so they are probed only as a last resort.
EMPTY_SEGMENT_COST = 1 << 40


def find_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` and `component_size` in rows.

    Text is split on ASCII whitespace, with ASCII letters lowercased. A text shorter than a shingle
    counts as one shingle, and a text without words matches nothing. Two documents are connected if
    their Jaccard similarity is at least `threshold`. A component's id is its smallest `doc_id`, and
    is null only if all of its ids are null.
    """
    grouped = _grouped(docs, threshold, shingle_words)
    return grouped.select(
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one row of the first document in each component from `find_near_duplicates`.

    Rows without words are never considered duplicates, so all of them are kept.
    """
    grouped = _grouped(docs, threshold, shingle_words)
    grouped = grouped.where("n_shingles > 0 AND component_size > 1")
    is_first = F.col("first") == document_sort_key()
    first_doc_counts = grouped.where(is_first).groupBy(*DOC_KEY).count()
    duplicate_keys = materialise(
        first_doc_counts.where(F.col("count") > 1).select(*DOC_KEY), "repeated"
    )
    deduplicated = (
        join_results(docs, duplicate_keys, "left_semi")
        .dropDuplicates(DOC_KEY)
        .select("row.*")
    )
    return exclude_documents(
        docs, grouped.where(~is_first).select(*DOC_KEY).union(duplicate_keys)
    ).union(deduplicated)


@materialised
def _grouped(docs: DataFrame, threshold: float, width: int) -> DataFrame:
    scheme = SegmentScheme(threshold_to_fraction(threshold))
    texts = select_keyed_texts(docs)
    schema = "doc_id long, text_key long, node long, n_shingles long"
    shingled = map_text_batches(texts, partial(_shingle_batch, width=width), schema)
    node_id = F.when(F.col("n_shingles") > 0, F.col("node")).otherwise(
        F.col("text_key")
    )
    catalogue = materialise(shingled.withColumn("node", node_id), "catalogue")

    sets = _contested_sets(texts, catalogue, scheme, width)
    entries = _index(sets, scheme)
    members = entries.select(F.col("own.bucket"), F.col("own.size"), "node").distinct()
    roots = find_similar_components(
        materialise(members, "members"),
        _allocate(entries),
        TokenSets(sets, scheme.threshold),
    )

    labelled = catalogue.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    components = labelled.groupBy("root").agg(
        F.min(document_sort_key()).alias("first"), F.count("*").alias("component_size")
    )
    grouped = labelled.join(materialise(components, "groups"), "root")
    return grouped.select(*DOC_KEY, "n_shingles", "first", "component_size")


@dataclass(frozen=True)
class SegmentScheme:
    """A scheme for partitioning sets into segments. Band `b` covers set sizes of bit length `b`.

    A pair is compared in the band of its smaller set, so each set is also indexed in the bands of
    smaller sets that it could match.
    """

    threshold: Fraction

    def bands(self, size: int) -> range:
        numerator, denominator = self.threshold.as_integer_ratio()
        return range(
            (-(-size * numerator // denominator)).bit_length(), size.bit_length() + 1
        )

    def needed(self, size: int, band: int) -> int:
        """Return the maximum number of tokens by which a set can differ from a match, plus one."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return min(size, 2**band - 1) * (denominator - numerator) // numerator + 1

    def segments(self, band: int) -> int:
        return math.ceil(self.needed(2**band, band) * (1 + SPARE_SEGMENT_FRACTION)) + 1

    def cut(self, tokens: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Partition a sorted set and return the signature and size of each segment.

        Signatures are sums, so subtracting a token gives the signature of the segment without it.
        """
        lower_bounds, seeds = _segment_table(self.segments(band), band)
        offsets = np.append(np.searchsorted(tokens, lower_bounds), len(tokens))
        sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens, out=sums[1:])
        return (
            sums[offsets[1:]] - sums[offsets[:-1]] + seeds,
            offsets[1:] - offsets[:-1],
        )


@lru_cache(maxsize=64)
def _segment_table(count: int, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's lower hash bound and its seed, which is its signature when empty."""
    lower_bounds = np.arange(count, dtype=np.uint64) * np.uint64(2**64 // count)
    return lower_bounds, np.random.PCG64(band).random_raw(count)


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    ngrams = hash_ngrams(hashes, width)
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            tokens = np.sort(ngrams[start : end - width + 1])
            yield tokens[run_start_mask(tokens)]
        else:
            yield hash_ngrams(hashes[start:end], max(end - start, 1))


def _hash_token_set(tokens: np.ndarray) -> int:
    """Hash a token set to a node id, so that documents with identical sets share one node."""
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - 2**63


def _shingle_batch(batch: pa.RecordBatch, width: int) -> Columns:
    sets = list(_shingle_sets(batch["text"], width))
    return {
        "node": [_hash_token_set(tokens) for tokens in sets],
        "n_shingles": [len(tokens) for tokens in sets],
        "item": [tokens.view(np.int64) for tokens in sets],
    }


@materialised
def _contested_sets(
    texts: DataFrame, catalogue: DataFrame, scheme: SegmentScheme, width: int
) -> DataFrame:
    """Return the `node` and sorted tokens of each set that may have a match.

    A set with the required number of segments unique to it could probe just those at no cost and
    would find nothing. Pruning these sets removes most of a corpus before deletions are indexed.
    """
    representatives = catalogue.groupBy("node").agg(F.min("text_key").alias("text_key"))
    candidates = _contested_nodes(texts, catalogue, scheme, width)
    candidate_keys = materialise(
        representatives.join(candidates, "node", "left_semi"), "holders"
    )
    candidate_texts = (
        bloom_filter_join(texts, candidate_keys, "text_key", "left_semi")
        .select("text")
        .distinct()
    )
    return map_text_batches(
        candidate_texts,
        partial(_shingle_batch, width=width),
        "node long, item array<long>",
    )


@materialised
def _contested_nodes(
    texts: DataFrame, catalogue: DataFrame, scheme: SegmentScheme, width: int
) -> DataFrame:
    def extract_signatures(batch: pa.RecordBatch) -> Entries:
        signatures = [np.empty(0, np.uint64)]
        metadata = [(0, 0, 0)]
        for tokens in filter(len, _shingle_sets(batch["text"], width)):
            for band in scheme.bands(len(tokens)):
                signatures.append(scheme.cut(tokens, band)[0])
                n_spare = len(signatures[-1]) - scheme.needed(len(tokens), band)
                metadata.append((_hash_token_set(tokens), band, n_spare))
        columns = np.repeat(np.array(metadata).T, list(map(len, signatures)), axis=1)
        return np.concatenate(signatures), dict(zip(fields, columns))

    fields = {"node": "long", "band": "byte", "spare": "int"}
    total_tokens = catalogue.agg(F.sum("n_shingles")).first()[0] or 0
    expected = int(2 * total_tokens * (1 / scheme.threshold - 1))
    collisions = find_colliding_entries(
        texts.select("text"), extract_signatures, fields, expected
    )
    return (
        collisions.groupBy(*fields)
        .count()
        .where(F.col("count") > F.col("spare"))
        .select("node")
    )


@materialised
def _index(sets: DataFrame, scheme: SegmentScheme) -> DataFrame:
    """Return the subsets and one-deletion neighbours that have a match, with their posting lists.

    Each signature has two posting lists: sets that have it as a `whole` segment, and sets that have
    it after one deletion. `own` is the list containing the entry, and `opposite` is the other. A
    list's `bucket` is a hash of its members, which deduplicates the many lists shared by the same
    near-duplicates.
    """
    schema = "node long, band byte, spare int, segment int, whole boolean, empty boolean, hash long"
    subsets, deletions = (
        map_text_batches(
            sets,
            partial(_build_index_entries, scheme=scheme, whole=whole),
            schema,
            by="item",
        )
        for whole in (True, False)
    )
    entries = _with_matching_deletions(subsets, deletions)
    whole = F.col("whole")
    postings = entries.groupBy("hash").agg(
        *(
            F.struct(
                F.bit_xor(F.when(condition, F.col("node"))).alias("bucket"),
                F.count_if(condition).alias("size"),
            ).alias(name)
            for name, condition in (("subsets", whole), ("deletions", ~whole))
        )
    )
    shared_postings = materialise(
        postings.where(F.col("subsets.size") + F.col("deletions.size") > 1), "lists"
    )
    return entries.join(shared_postings, "hash").select(
        *entries.drop("hash").columns,
        F.when(whole, F.col("subsets")).otherwise(F.col("deletions")).alias("own"),
        F.when(whole, F.col("deletions")).otherwise(F.col("subsets")).alias("opposite"),
    )


@materialised
def _with_matching_deletions(subsets: DataFrame, deletions: DataFrame) -> DataFrame:
    return subsets.unionByName(
        deletions.join(subsets.select("hash"), "hash", "left_semi")
    )


def _build_index_entries(
    batch: pa.RecordBatch, scheme: SegmentScheme, whole: bool
) -> Columns:
    """Build one entry per segment of each set if `whole`, otherwise one per token deletion."""
    metadata, parts = [], []
    for node, item in zip(batch["node"].to_pylist(), batch["item"]):
        tokens = item.values.to_numpy().view(np.uint64)
        for band in scheme.bands(len(tokens)):
            hashes, sizes = scheme.cut(tokens, band)
            segments = np.arange(len(sizes))
            metadata.append(
                (node, band, 2 * len(sizes) - scheme.needed(len(tokens), band))
            )
            if not whole:
                segments = np.repeat(segments, sizes)
                hashes = hashes[segments] - tokens
                sizes = sizes[segments] - 1
            parts.append((segments, sizes == 0, hashes.view(np.int64)))
    repeated = np.repeat(np.array(metadata).T, [len(part[0]) for part in parts], axis=1)
    columns = [
        *repeated,
        *map(np.concatenate, zip(*parts)),
        np.full(repeated.shape[1], whole),
    ]
    return dict(
        zip(("node", "band", "spare", "segment", "empty", "hash", "whole"), columns)
    )


@materialised
def _allocate(entries: DataFrame) -> DataFrame:
    """Select the buckets that each node probes for candidates.

    Each segment has two probes: equal subsets, then subsets one deletion away on either side. Each
    probe that misses another set proves one more differing token. A set needs only enough probes
    to exceed the maximum allowed difference, so it skips its `spare` most expensive ones.
    """
    whole = F.col("whole")
    penalty = F.when(F.col("empty"), EMPTY_SEGMENT_COST).otherwise(0)
    n_equal = F.when(whole, F.col("own.size") - 1).otherwise(0)
    n_near = F.col("opposite.size")
    segment_window = Window.partitionBy("node", "band", "segment")
    equal_cost, near_cost = (
        F.sum(F.when(size > 0, size + penalty).otherwise(0)).over(segment_window)
        for size in (n_equal, n_near)
    )
    costs = entries.repartition("node").select(
        *("node", "band", "spare", "segment"),
        F.when(n_equal > 0, F.col("own.bucket")).alias("equal"),
        F.col("opposite.bucket").alias("near"),
        equal_cost.alias("first"),
        near_cost.alias("second"),
    )
    # The second probe is only valid together with the first, so it must never rank as cheaper.
    unpivot = "stack(2, 1, first, equal, 2, greatest(first, second), near) as (step, cost, bucket)"
    probes = costs.selectExpr("node", "band", "spare", "segment", unpivot).where(
        "cost > 0"
    )
    cost_window = Window.partitionBy("node", "band").orderBy(
        F.desc("cost"), F.desc("step"), "segment"
    )
    ranked = probes.withColumn("rank", F.dense_rank().over(cost_window))
    return (
        ranked.where(F.col("rank") > F.col("spare"))
        .select("bucket", "node")
        .dropna()
        .distinct()
    )
