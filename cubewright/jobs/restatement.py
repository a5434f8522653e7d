"""Restate a stored cube after lookup or holiday changes, which incremental loads do not detect."""

from __future__ import annotations

from pyspark.sql import functions as F

from cubewright.operators.differences import count_row_occurrences
from cubewright.operators.items import filter_updated_between
from cubewright.operators.joins import keys_counted_once, lookup_join
from cubewright.plans.cube import build_cube
from cubewright.schemas import ITEM_KEY
from cubewright.scratch import materialise, scratch_scope
from cubewright.sinks import FolderTable
from cubewright.sinks.upsert import upsert
from cubewright.sources.warehouse import Warehouse
from cubewright.windows import RunWindow


def restate(cube: FolderTable, warehouse: Warehouse, window: RunWindow) -> int:
    """Reconcile the cube with current source data for `window` and return the changed item count.

    An item has changed if its rows differ in any value or in count, regardless of the cause. Only
    those items are rewritten, timestamped with `window.clock`. The update is atomic and
    idempotent. The window must span the whole cube, since rows outside it are deleted.
    """
    with scratch_scope(), keys_counted_once():
        row_counts = count_row_occurrences(
            cube.read(), build_cube(warehouse.facts, warehouse, window)
        )
        mismatches = row_counts.where(F.col("stored") != F.col("expected"))
        changed_keys = materialise(
            mismatches.select(ITEM_KEY).distinct(), "restated-items"
        )
        if changed_count := changed_keys.count():
            # Reuse the hot keys found during the comparison; they apply to any subset of these rows.
            window_facts = filter_updated_between(
                warehouse.facts, window.since, window.until
            )
            changed_facts = lookup_join(
                window_facts, changed_keys, [ITEM_KEY], "left_semi"
            )
            upsert(
                cube,
                build_cube(changed_facts, warehouse, window, skew_of=window_facts),
                changed_keys,
            )
    return changed_count
