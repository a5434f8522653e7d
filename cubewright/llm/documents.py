"""Helpers for keying documents, splitting them into words, and joining results back to them."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubewright.operators.joins import join_on

# Ids may be null or duplicated, so the document key combines the id with a hash of id and text.
DOC_KEY = ("doc_id", "text_key")

# Matches a run of any characters except ASCII whitespace.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches a run of lowercase ASCII letters, digits and non-ASCII characters.
NORMALISED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

MAX_BLOOM_SLOTS = 1 << 18


def key_columns() -> list[Column]:
    doc_id = F.col("doc_id").cast("long")
    return [
        doc_id.alias("doc_id"),
        F.xxhash64(doc_id, _text_or_empty()).alias("text_key"),
    ]


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `DOC_KEY`, `text` and any extra columns, replacing null text with an empty string."""
    return docs.select(*key_columns(), _text_or_empty().alias("text"), *extra_cols)


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_sort_key(*secondary_cols: str) -> Column:
    """Return a struct that sorts documents by id, nulls last, and then by `secondary_cols`."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), *DOC_KEY, *secondary_cols)


def join_results(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Pack each row of `docs` into a `row` struct and join it to `results` on `DOC_KEY`.

    Pass materialised results so that Spark knows their size and can split skewed keys.
    """
    keyed_docs = docs.select(F.struct("*").alias("row"), *key_columns())
    return join_on(keyed_docs, results, DOC_KEY, how, nulls_match=True)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose `DOC_KEY` is not in `rejected`."""
    return join_results(docs, rejected.select(*DOC_KEY), "left_anti").select("row.*")


def bloom_filter_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or semi join on a hash key, dropping most unmatched `left` rows before the shuffle.

    The Bloom filter is broadcast as at most `MAX_BLOOM_SLOTS` 64-bit words. As it saturates, more
    false positives pass through and are removed by the join itself.
    """
    slot = F.shiftright(key, 6).bitwiseAND(MAX_BLOOM_SLOTS - 1)
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col(key).bitwiseAND(63).cast("int")
    )
    bloom_filter = right.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits"))
    might_match = (slot == F.col("slot")) & (F.col("bits").bitwiseAND(bit) != 0)
    return left.join(F.broadcast(bloom_filter), might_match, "left_semi").join(
        right, key, how
    )


def split_words(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(WHITESPACE_WORD_PATTERN), 0)


def split_normalised_words(text: Column | str) -> Column:
    """Split text into words, dropping ASCII punctuation and lowercasing ASCII letters."""
    lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(NORMALISED_WORD_PATTERN), 0)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`, rather than once per element inside an array function."""
    return F.transform(F.array(value), body)[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap `value` so the optimizer cannot inline it into a later filter and evaluate it twice.

    Spark does not push predicates down past expressions that it considers non-deterministic.
    """
    return F.when(F.spark_partition_id() >= 0, value)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
