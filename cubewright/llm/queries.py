"""Queries that run each operator on a folder's `documents` table, returning a row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright.llm import bpe
from cubewright.llm.decontamination import find_contamination
from cubewright.llm.documents import bloom_filter_join
from cubewright.llm.jaccard_join import find_near_duplicates
from cubewright.llm.language_id import fit_language_model
from cubewright.llm.licenses import scan_licenses
from cubewright.llm.line_dedup import dedup_lines
from cubewright.llm.quality_rules import score_quality
from cubewright.llm.substring_dedup import dedup_substrings
from cubewright.llm.token_counts import count_tokens
from cubewright.llm.toxicity import fit_toxicity

PIECE_MODEL = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096
TOXIC_SCORE = 0.3
# Notice phrases whose exact matches are counted in the licence report.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the URI of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return (
        f"{folder}/{name}"
        if ":/" in folder
        else f"file:{os.path.abspath(folder)}/{name}"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with 25% `held_out` from training.

    An ID is toxic if any of its labels is. Non-toxic labels only contribute to the class prior.
    """
    docs = read_table(spark, sf_dir)
    held_out = _is_in_fold(2, of=4)
    labels = (
        read_table(spark, sf_dir, "labels")
        .where(~held_out)
        .dropna(subset=["doc_id", "toxic"])
    )
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    train_docs = docs.where(~held_out).select("doc_id", "text")
    toxic_docs = bloom_filter_join(
        train_docs, doc_labels.where("toxic = 1"), "doc_id", "left_semi"
    )
    prior = doc_labels.agg(F.avg("toxic")).first()[0] or 0.0
    scores = fit_toxicity(toxic_docs, train_docs, prior).score(docs)
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of documents with five-word shingle Jaccard similarity >= 0.8."""
    return find_near_duplicates(read_table(spark, sf_dir))


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report exact matches of the base phrases, and the labels of all exact or fuzzy matches.

    `score` is the normalised edit similarity of the best match, or 0 if there is none.
    """

    def join_labels(matches_col: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(F.col(matches_col)["label"])), ","
        )

    base_matches = F.filter(
        "notices", lambda match: (match.edits == 0) & match.phrase.isin(*BASE_PHRASES)
    )
    similarities = F.transform(
        "notices", lambda match: 1 - match.edits / F.length(match.phrase)
    )
    scanned = scan_licenses(read_table(spark, sf_dir)).withColumn("base", base_matches)
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").cast("long").alias("first_word"),
        F.array_max("base.word").cast("long").alias("last_word"),
        join_labels("base").alias("base_labels"),
        join_labels("notices").alias("labels"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic text statistics, filter flags, and quality probability."""
    return score_quality(read_table(spark, sf_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality"),
    )


def token_budget(
    spark: SparkSession, sf_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, and flag those over the context limit."""
    counts = count_tokens(
        read_table(spark, sf_dir), tokenizer_file(PIECE_MODEL, tokenizers)
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and hash the matched item IDs."""
    contamination = find_contamination(
        read_table(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def bpe_digests(
    spark: SparkSession, sf_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return digests of each document's BPE token IDs and of the text decoded from them."""
    vocabulary = tokenizer_file(WORD_VOCABULARY, tokenizers)
    return bpe.encode(read_table(spark, sf_dir), vocabulary, with_decoded=True).select(
        "doc_id", *token_digests()
    )


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of `ids` and `decoded`."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words removed as duplicate 20-grams, and hash the remaining text."""
    return dedup_substrings(read_table(spark, sf_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_table(spark, sf_dir))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, with 20% `held_out` from training."""
    docs = read_table(spark, sf_dir)
    held_out = _is_in_fold(0, of=5)
    predictions = fit_language_model(docs.where(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns a row to `fold`. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
