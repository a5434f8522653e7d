"""Convert raw documents to token IDs: filter, deduplicate, decontaminate and tokenize.

Each stage consumes the previous stage's output. All but the last preserve their input columns.

    python corpus_pipeline.py FOLDER_WITH_DOCUMENTS_AND_BENCHMARK NEW_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright.llm import bpe
from cubewright.llm.decontamination import drop_contaminated
from cubewright.llm.jaccard_join import drop_near_duplicates
from cubewright.llm.line_dedup import drop_repeated_lines
from cubewright.llm.quality_rules import drop_low_quality
from cubewright.llm.queries import (
    WORD_VOCABULARY,
    read_table,
    token_digests,
    tokenizer_file,
)
from cubewright.scratch import materialised
from cubewright.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line's first occurrence, drop documents left empty and update `n_chars`."""
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the lowest ID per group. Documents with no words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token `ids` with checksums of the IDs and decoded text. Null texts have no tokens."""
    encoded_df = bpe.encode(docs, tokenizer_file(WORD_VOCABULARY), with_decoded=True)
    return encoded_df.select("doc_id", *token_digests(), "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each stage's output as Parquet."""

    @materialised
    def run_stage(docs: DataFrame, stage) -> DataFrame:
        return stage(spark, docs, sf_dir)

    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = run_stage(docs, stage)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.source).write.parquet(options.output)
