"""Batch jobs that load the staging table, publish it, and keep the cube up to date.

The functions exported here write their tables to the `output` folder. If it is omitted, they use
scratch space that lasts for the lifetime of the application. Each job reads back its output and
returns either all columns or the most relevant ones.
"""

from cubewright.jobs.ageing import cube_ageing_refresh
from cubewright.jobs.compaction import current_items, terms_timeline
from cubewright.jobs.loads import (
    sales_cube_backfill,
    sales_cube_concurrent_runs,
    sales_cube_daily,
    stage_bulk_load,
    stage_load,
    stage_reset,
    stage_window_append,
    window_append,
)
from cubewright.jobs.publishing import cube_daily_catchup, cube_publish_upsert

__all__ = [
    "cube_ageing_refresh",
    "cube_daily_catchup",
    "cube_publish_upsert",
    "current_items",
    "sales_cube_backfill",
    "sales_cube_concurrent_runs",
    "sales_cube_daily",
    "stage_bulk_load",
    "stage_load",
    "stage_reset",
    "stage_window_append",
    "terms_timeline",
    "window_append",
]
