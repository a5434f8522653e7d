"""Tests that shuffle files are cleaned up promptly after a step is materialised."""

import os
import time

from pyspark.sql import functions as F

from cubewright import scratch
from cubewright.llm.jaccard_join import find_near_duplicates
from cubewright.scratch import materialised
from tests.llm.corpus import create_documents_df, generate_sentence


def list_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    dir_listings = (
        names
        for local_dir in disk_manager.localDirsString()
        for _, _, names in os.walk(local_dir)
    )
    return {
        name for names in dir_listings for name in names if name.startswith("shuffle_")
    }


def find_leaked_shuffle_files(spark, baseline_files):
    """Return new shuffle files that remain after waiting for Spark to clean them up."""
    deadline = time.monotonic() + 20
    while (
        remaining_files := list_shuffle_files(spark) - baseline_files
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    return remaining_files


def test_shuffle_files_are_removed_while_plan_is_still_referenced(spark):
    baseline_files = list_shuffle_files(spark)
    referenced_dfs = []

    @materialised
    def count_by_key(df):
        referenced_dfs.append(df.groupBy((F.col("id") % 7).alias("key")).count())
        assert len(referenced_dfs[0].collect()) == 7
        return referenced_dfs[0]

    materialised_df = count_by_key(spark.range(700))
    assert not find_leaked_shuffle_files(spark, baseline_files)
    assert sorted(materialised_df.collect()) == [(key, 100) for key in range(7)]


def test_similarity_join_removes_shuffle_files_after_each_step(spark, monkeypatch):
    baseline_files = list_shuffle_files(spark)
    original_store = scratch._store

    def store_and_assert_no_leaks(df, folder):
        materialised_df = original_store(df, folder)
        assert not find_leaked_shuffle_files(spark, baseline_files), folder
        return materialised_df

    monkeypatch.setattr(scratch, "_store", store_and_assert_no_leaks)
    duplicates_df = find_near_duplicates(
        create_documents_df(
            spark, [(n, f"{generate_sentence(1, 200)} {n}") for n in range(4)]
        )
    )
    assert [row.component_id for row in duplicates_df.collect()] == [0] * 4
