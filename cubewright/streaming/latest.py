"""Streaming jobs whose output is derived from the latest state of each item."""

from __future__ import annotations

from abc import abstractmethod
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cubewright.functions import rules
from cubewright.functions.aggregates import sum_amount, zero_if_null
from cubewright.functions.business_days import BusinessCalendar
from cubewright.milestones import CREATED, DELIVERED
from cubewright.operators.items import get_latest_items
from cubewright.schemas import ITEM_KEY, UPDATED_AT, UPDATED_ON
from cubewright.scratch import materialise
from cubewright.sinks.upsert import (
    ITEMS_PER_RANGE,
    read_candidate_rows,
    partition_by_key_range,
    upsert,
    upsert_newer,
)
from cubewright.streaming.job import MicroBatch, StreamJob


class LatestStateJob(StreamJob):
    """Track each item's latest `state` and detect the changes in each batch.

    The state table is append-only, so a batch writes no more rows than it contains and reads only
    the key ranges of its items. Subclasses update their own tables before the append, so a batch
    replayed after an interruption between those writes detects the same changes.
    """

    def __init__(
        self, facts: DataFrame, folder: str, items_per_range: int = ITEMS_PER_RANGE
    ) -> None:
        super().__init__(facts.sparkSession, folder)
        state = self._state().alias("state")
        self._arriving = facts.select(ITEM_KEY, UPDATED_AT, UPDATED_ON, state)
        self._states = self._table("item_states")
        self._states.create_if_missing(
            self._arriving.schema, partition_by_key_range(items_per_range)
        )

    @abstractmethod
    def _state(self) -> Column:
        """Return the state struct to track for a fact row, or null if the row is irrelevant."""

    def _store(self, changes: DataFrame, batch: MicroBatch) -> None:
        """Append the new states. `changes` holds each changed item's new `state` and `previous` one."""
        batch.append_to(self._states, changes.drop("previous"))

    def _writer(self) -> DataStreamWriter:
        return self._for_each_batch(self._arriving, self._apply, cache=True)

    def _apply(self, batch: MicroBatch) -> None:
        if batch.is_in(self._states):
            return
        # Wrapped in a struct, a null timestamp sorts first and is distinct from an unmatched row.
        stored_states = get_latest_items(
            read_candidate_rows(self._states, batch.rows.select(ITEM_KEY))
        ).select(
            ITEM_KEY,
            F.struct(UPDATED_AT).alias("stored_at"),
            F.col("state").alias("previous"),
        )
        is_newer = F.isnull("stored_at") | (F.struct(UPDATED_AT) > F.col("stored_at"))
        changes = (
            get_latest_items(batch.rows)
            .join(stored_states, ITEM_KEY, "left")
            .where(is_newer)
        )
        self._store(materialise(changes.drop("stored_at"), "item-changes"), batch)


class ItemUpsert(LatestStateJob):
    """Upsert each item's latest state and sales classification, ignoring stale updates."""

    def read(self) -> DataFrame:
        return self._states.read().select(ITEM_KEY, UPDATED_AT, "state.*")

    def _state(self) -> Column:
        return F.struct(
            "order_key",
            "seller_key",
            "status",
            zero_if_null("price").alias("price"),
            rules.operating_date().alias("operating_dt"),
            rules.net_sale_flag().alias("NIS_Value"),
        )

    def _apply(self, batch: MicroBatch) -> None:
        """Upsert directly, skipping change detection because the state table is the output."""
        if not batch.is_in(self._states):
            latest_states = get_latest_items(batch.rows)
            item_keys = batch.rows.select(ITEM_KEY)
            upsert_newer(
                self._states, latest_states, item_keys, UPDATED_AT, **batch.notes
            )


class NetSales(LatestStateJob):
    """Incrementally aggregate net sales by operating date and region.

    Each change retracts the item's previous contribution and adds the new one, so a return
    reverses the sale without reaggregating the other items.
    """

    _GROUP = ("operating_dt", "region_name")

    def __init__(
        self, facts: DataFrame, folder: str, items_per_range: int = ITEMS_PER_RANGE
    ) -> None:
        super().__init__(facts, folder, items_per_range)
        self._totals = self._table("net_sales")
        schema_template = self._contributions(self._states.read(), "state", 1)
        self._totals.create_if_missing(self._summed(schema_template).schema)

    def read(self) -> DataFrame:
        return self._totals.read()

    def _state(self) -> Column:
        sale = F.struct(F.col(DELIVERED).alias("operating_dt"), "region_name", "price")
        return F.when(rules.is_sold() & F.col(DELIVERED).isNotNull(), sale)

    def _store(self, changes: DataFrame, batch: MicroBatch) -> None:
        if not batch.is_in(self._totals):
            contributions = (
                self._totals.read()
                .unionByName(self._contributions(changes, "previous", -1))
                .unionByName(self._contributions(changes, "state", 1))
            )
            self._totals.replace(self._summed(contributions), **batch.notes)
        super()._store(changes, batch)

    def _contributions(self, items: DataFrame, state_col: str, sign: int) -> DataFrame:
        sales = items.where(F.col(state_col).isNotNull()).select(f"{state_col}.*")
        amounts = F.lit(sign).alias("sold_items"), (sign * F.col("price")).alias(
            "net_sales"
        )
        return sales.select(*self._GROUP, *amounts)

    def _summed(self, contributions: DataFrame) -> DataFrame:
        totals = contributions.groupBy(*self._GROUP).agg(
            F.sum("sold_items").alias("sold_items"),
            sum_amount("net_sales").alias("net_sales"),
        )
        return totals.where(F.col("sold_items") > 0)


class OverdueAlerts(LatestStateJob):
    """Report open items whose age in business days exceeds their SLA.

    The as-of date is the latest update date seen so far. The ages of all open items are
    recomputed after every batch, so an item can become overdue without receiving an update.
    """

    def __init__(
        self,
        facts: DataFrame,
        calendar: BusinessCalendar,
        folder: str,
        items_per_range: int = ITEMS_PER_RANGE,
    ) -> None:
        super().__init__(facts, folder, items_per_range)
        self._calendar = calendar
        self._watched = self._table("open_items")
        open_items = self._open_items(self._states.read())
        self._watched.create_if_missing(
            open_items.schema, partition_by_key_range(items_per_range)
        )
        self._alerts = self._table("alerts")
        self._alerts.create_if_missing(self._overdue(None).schema)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _state(self) -> Column:
        has_sla = F.col(CREATED).isNotNull() & (F.col("sla_max_days") > 0)
        sla_state = F.struct("seller_key", CREATED, "sla_max_days")
        return F.when(has_sla & rules.closing_date().isNull(), sla_state)

    def _store(self, changes: DataFrame, batch: MicroBatch) -> None:
        open_item_changes = changes.where(
            F.isnotnull("state") | F.isnotnull("previous")
        )
        # Both writes are idempotent, so no replay check is needed.
        upsert(
            self._watched,
            self._open_items(open_item_changes),
            open_item_changes.select(ITEM_KEY),
        )
        (batch_max_date,) = batch.rows.agg(F.max(UPDATED_ON)).first()
        stored_as_of = self._alerts.notes.get("as_of")
        as_of = max(
            filter(
                None,
                [batch_max_date, stored_as_of and date.fromisoformat(stored_as_of)],
            ),
            default=None,
        )
        self._alerts.replace(self._overdue(as_of), as_of=as_of and as_of.isoformat())
        super()._store(changes, batch)

    @staticmethod
    def _open_items(items: DataFrame) -> DataFrame:
        return items.where(F.col("state").isNotNull()).select(ITEM_KEY, "state.*")

    def _overdue(self, as_of: date | None) -> DataFrame:
        return (
            self._watched.read()
            .withColumn("as_of_dt", F.lit(as_of).cast("date"))
            .withColumn("age_days", self._calendar.days_between(CREATED, "as_of_dt"))
            .withColumn("days_overdue", F.col("age_days") - F.col("sla_max_days"))
            .where(F.col("age_days") > F.col("sla_max_days"))
            .drop(CREATED, "sla_max_days")
        )
