"""Tests for shuffle count and task sizing in fact table compaction."""

import re

from cubewright import jobs, session
from tests.support import data_folder, written_plans


def test_full_rows_are_shuffled_once(spark, awkward_folder, at_any_size):
    with written_plans() as physical_plans:
        jobs.current_items(spark, awkward_folder)
    (plan,) = physical_plans
    assert plan[: plan.index("FileScan")].count("Exchange") == 1


def test_sort_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(session, "SORT_TASK_BYTES", 10_000)
    conf_keys = "spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes"
    original_values = [spark.conf.get(key) for key in conf_keys]
    with written_plans() as physical_plans:
        jobs.current_items(spark, data_folder("sf0.001"))
    n_partitions = re.search(
        r"hashpartitioning\(sales_item_key#\w+, (\d+)\)", physical_plans[0]
    )[1]
    assert int(n_partitions) > int(original_values[0])
    assert [spark.conf.get(key) for key in conf_keys] == original_values
