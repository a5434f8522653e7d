from contextlib import suppress
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cubewright.filesystem import HadoopPath
from cubewright.sinks import ConcurrentWriteError, FolderTable
from cubewright.sinks.upsert import partition_by_key_range, read_matching_rows, upsert
from cubewright.threads import run_concurrently
from tests.support import values


@pytest.fixture
def path(tmp_path):
    return tmp_path / "a table with spaces"


@pytest.fixture
def rows(spark):
    def create_df(*pairs):
        values_sql = ", ".join(f"(bigint({key}), '{text}')" for key, text in pairs)
        return spark.sql(f"FROM VALUES {values_sql} AS rows (k, v)").coalesce(1)

    return create_df


def try_to_create(file, text, winners):
    with suppress(FileExistsError):
        file.create_text(text)
        winners.append(text)


def test_upsert_replaces_all_rows_per_key_and_skips_unaffected_partitions(
    spark, at_any_size, path, rows
):
    table = FolderTable(spark, path)
    table.replace(
        rows((11, "cold"), (19, "cold")), partition_by=partition_by_key_range(10, "k")
    )
    (unaffected_file,) = table.read().inputFiles()
    table.append(
        rows((2, "old"), (2, "older"), (3, "kept"), (24, "deleted"), ("NULL", "old"))
    )

    updates_df = rows((2, "new"), (2, "new"), (35, "new"), ("NULL", "new"))
    keys_df = updates_df.union(rows((24, ""))).select("k")
    assert unaffected_file not in read_matching_rows(table, keys_df).inputFiles()
    upsert(table, updates_df, keys_df)

    assert values(FolderTable(spark, path).read()) == [
        *((None, "new"), (2, "new"), (2, "new"), (3, "kept")),
        *((11, "cold"), (19, "cold"), (35, "new")),
    ]
    assert unaffected_file in table.read().inputFiles()
    assert sorted(name[-11:] for name in table.unused_folders()) == [
        "key_range=0",
        "key_range=2",
    ]


def test_expire_bounds_disk_usage_and_preserves_other_runs_data(spark, path, rows):
    table = FolderTable(spark, path)
    table.replace(
        rows((1, "first"), (11, "cold")), partition_by=partition_by_key_range(10, "k")
    )
    other_run_folder = path / "data/write-of-another-run/key_range=0"
    other_run_folder.mkdir(parents=True)
    for text in "abcd":
        snapshot_df = table.read()
        upsert(table, rows((1, text)), rows((1, text)).select("k"))
        table.expire()
        assert (len(list(path.rglob("part-*.parquet"))), snapshot_df.count()) == (3, 2)
    assert other_run_folder.exists() and values(table.read()) == [
        (1, "d"),
        (11, "cold"),
    ]


def test_compacting_appends_preserves_rows_and_metadata(spark, path, rows):
    table = FolderTable(spark, path)
    table.replace(rows((0, "same")), batch=7)
    for key in (1, 1, 2):
        table.append(rows((key, "same")))
    table.gather(3)
    assert (len(table.read().inputFiles()), table.notes) == (2, {"batch": 7})
    assert values(table.read(), "k") == [(0,), (1,), (1,), (2,)]


def test_failed_write_leaves_rows_and_metadata_unchanged(spark, path, rows):
    table = FolderTable(spark, path)
    table.replace(rows((1, "safe")), day="monday")
    failing_df = rows((1, "")).withColumn("v", F.raise_error("stopped").cast("string"))
    for write in (table.replace, table.append):
        with pytest.raises(PySparkException, match="stopped"):
            write(failing_df, day="tuesday")
    reopened = FolderTable(spark, path)
    assert (values(reopened.read()), reopened.notes) == (
        [(1, "safe")],
        {"day": "monday"},
    )


def test_reads_have_snapshot_isolation(spark, path, rows):
    table = FolderTable(spark, path)
    table.replace(rows((1, "before")))
    snapshot_df = table.read()
    FolderTable(spark, path).replace(rows((1, "after")))
    assert (values(snapshot_df), values(table.read())) == (
        [(1, "before")],
        [(1, "after")],
    )


def test_conflicting_update_raises_concurrent_write_error(spark, path, rows):
    table = FolderTable(spark, path)
    table.replace(rows((1, "first")))

    def update_with_concurrent_append(existing_df):
        FolderTable(spark, path).append(rows((2, "faster")))
        return existing_df.withColumn("v", F.lit("slower"))

    with pytest.raises(ConcurrentWriteError):
        table.update({}, update_with_concurrent_append)
    assert values(table.read()) == [(1, "first"), (2, "faster")]


def test_exactly_one_concurrent_commit_succeeds(spark, path):
    for attempt in range(10):
        file, winners = HadoopPath(spark, path / str(attempt)), []
        run_concurrently(
            spark, [partial(try_to_create, file, str(n), winners) for n in range(8)]
        )
        assert winners == [file.read_text()]


def test_create_if_missing_preserves_concurrently_created_table(
    spark, path, rows, monkeypatch
):
    FolderTable(spark, path).replace(rows((1, "faster")))
    stale_table = FolderTable(spark, path)
    monkeypatch.setattr(stale_table, "exists", lambda: False)
    stale_table.create_if_missing(rows((1, "")).schema)
    assert values(stale_table.read()) == [(1, "faster")]


def test_reading_missing_table_raises(spark, path):
    with pytest.raises(FileNotFoundError):
        FolderTable(spark, path).read()
