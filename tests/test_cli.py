import json
import shutil

import pytest

from cubewright import cli
from cubewright.plain_sql import load_plain_sql
from cubewright.registry import QUERIES
from cubewright.schemas import FACTS
from cubewright.sinks import FolderTable
from tests.support import assert_same_rows, data_folder, run_duckdb_query, values


@pytest.fixture
def source():
    return data_folder("sf0.001")


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command_line: cli.main(command_line.split())


def test_list_prints_all_queries(command, capsys):
    command("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_daily_load_is_published_and_exported(spark, command, source, tmp_path):
    date_args = "--from current_date-1 --to current_date --clock 2023-07-05T06:00"
    command(f"load --source {source} --output {tmp_path} {date_args} --run-name daily")
    command(f"publish --output {tmp_path} --run-name daily")
    command(f"read {tmp_path}/sales_cube --save {tmp_path}/export")
    exported_df = spark.read.parquet(f"{tmp_path}/export")
    assert_same_rows(
        exported_df, run_duckdb_query(load_plain_sql("sales_cube_daily"), source)
    )


def test_report_uses_date_range_arguments(spark, command, source, tmp_path):
    date_args = "--from 01032023 --to 03032023"
    command(
        f"run backlog_daily_history --source {source} {date_args} --save {tmp_path}/result"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/result").select("backlog_dt").distinct().count()
        == 3
    )


def test_report_accepts_only_supported_parameters(
    spark, command, source, tmp_path, capsys
):
    command(
        f"run top_skus_per_category --source {source} --set top=1 --save {tmp_path}/result"
    )
    assert set(values(spark.read.parquet(f"{tmp_path}/result"), "sales_rank")) == {(1,)}
    with pytest.raises(SystemExit):
        command(f"run top_skus_per_category --source {source} --set bottom=1")
    assert "takes ['top']" in capsys.readouterr().err


def test_sql_command_applies_policy_file(command, source, tmp_path, capsys):
    (tmp_path / "policy.json").write_text('{"weekend": []}')
    (tmp_path / "q.sql").write_text(
        "SELECT max(date_diff_exc_weekend(:since, :as_of)) d FROM p"
    )
    options = f"--source {source} --input p=product --policy {tmp_path}/policy.json"
    command(f"sql {tmp_path}/q.sql {options}")
    assert "|151|" in capsys.readouterr().out


def test_stream_processes_available_data_and_stops(spark, command, source, tmp_path):
    (tmp_path / FACTS).mkdir()
    shutil.copy(f"{source}/{FACTS}.parquet", tmp_path / FACTS)
    command(
        f"stream net-sales --source {source} --feeds {tmp_path} --output {tmp_path}/job"
    )
    net_sales_table = FolderTable(spark, tmp_path / "job/net_sales")
    assert net_sales_table.notes["stream"] and not net_sales_table.read().isEmpty()


def test_invalid_date_exits_without_writing_output(command, source, tmp_path, capsys):
    with pytest.raises(SystemExit):
        command(f"load --source {source} --output {tmp_path} --from 2023-01-01")
    assert "day-month-year" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_load_rejects_report_only_items_option(command, source, tmp_path):
    with pytest.raises(SystemExit):
        command(f"load --source {source} --output {tmp_path} --items {tmp_path}")
