"""Storage-independent access to one market's input tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from cubewright import schemas
from cubewright.functions.business_days import BusinessCalendar
from cubewright.functions.rules import MarketPolicy
from cubewright.identifiers import validate_identifier
from cubewright.operators.items import get_latest_items
from cubewright.threads import run_concurrently


class Warehouse:
    """One market's tables and policy.

    `loader` returns the DataFrame for a table name. Tables are loaded lazily and keep their source
    types, so a job needs only the tables and columns that it reads.
    """

    def __init__(
        self, loader: Callable[[str], DataFrame], policy: MarketPolicy = MarketPolicy()
    ) -> None:
        self._load = loader
        self._opened: dict[str, DataFrame] = {}
        self._stored_items: DataFrame | None = None
        self.policy = policy

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        folder: str | os.PathLike[str],
        policy: MarketPolicy = MarketPolicy(),
    ) -> Warehouse:
        """Create a warehouse from `<folder>/<table>.parquet` paths, each a file or a folder."""
        return cls(
            lambda name: spark.read.parquet(f"{os.fspath(folder)}/{name}.parquet"),
            policy,
        )

    @classmethod
    def in_catalog(
        cls, spark: SparkSession, namespace: str, policy: MarketPolicy = MarketPolicy()
    ) -> Warehouse:
        """Create a warehouse from a database in the Spark catalog."""
        prefix = validate_identifier(namespace)
        return cls(lambda name: spark.read.table(f"{prefix}.{name}"), policy)

    @classmethod
    def of_frames(
        cls, tables: Mapping[str, DataFrame], policy: MarketPolicy = MarketPolicy()
    ) -> Warehouse:
        """Create a warehouse from existing DataFrames, keyed by table name."""
        return cls(tables.__getitem__, policy)

    def with_tables(self, overrides: Mapping[str, DataFrame]) -> Warehouse:
        """Return a new warehouse with the given tables overridden."""
        return Warehouse(
            lambda name: overrides[name] if name in overrides else self.table(name),
            self.policy,
        )

    def with_stored_items(self, items: DataFrame) -> Warehouse:
        """Return a new warehouse that reads `items` from a table written by `jobs.current_items`.

        Reports then avoid a shuffle by item key, and their filters are pushed down to the scan.
        """
        warehouse = self.with_tables({})
        warehouse._stored_items = schemas.select_schema_columns(
            items, schemas.SCHEMAS[schemas.FACTS], "items"
        )
        return warehouse

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = schemas.select_schema_columns(
                self._load(name), schemas.SCHEMAS[name], name
            )
        return self._opened[name]

    def strict_table(self, name: str) -> DataFrame:
        """Load a table, requiring every declared column with its exact declared type."""
        schema = schemas.SCHEMAS[name]
        return schemas.require_exact_types(self._load(name), schema, name).select(
            *schema.names
        )

    def open_all(self, spark: SparkSession, names: Iterable[str]) -> None:
        """Load and validate tables concurrently, as each needs a file listing and a Spark job."""
        pending_names = [name for name in names if name not in self._opened]
        run_concurrently(spark, [partial(self.table, name) for name in pending_names])

    @property
    def facts(self) -> DataFrame:
        return self.table(schemas.FACTS)

    @property
    def items(self) -> DataFrame:
        """The latest fact row for each order item."""
        return (
            get_latest_items(self.facts)
            if self._stored_items is None
            else self._stored_items
        )

    @property
    def app_items(self) -> DataFrame:
        return self.table(schemas.APP_ITEMS)

    @property
    def employees(self) -> DataFrame:
        return self.table(schemas.EMPLOYEES)

    @property
    def stores(self) -> DataFrame:
        return self.table(schemas.STORES)

    @property
    def products(self) -> DataFrame:
        return self.table(schemas.PRODUCTS)

    @property
    def legacy_terms(self) -> DataFrame:
        return self.table(schemas.LEGACY_TERMS)

    @property
    def dated_terms(self) -> DataFrame:
        return self.table(schemas.DATED_TERMS)

    @cached_property
    def calendar(self) -> BusinessCalendar:
        """The business calendar that excludes weekends and holidays."""
        return BusinessCalendar.from_table(
            self.table(schemas.HOLIDAYS), self.policy.weekend
        )

    @property
    def weekdays(self) -> BusinessCalendar:
        """The business calendar that excludes only weekends. It does not need the holiday table."""
        return BusinessCalendar(self.policy.weekend)


# The input to reports and jobs: a warehouse, or the path to a folder of Parquet tables.
Source = Warehouse | str | os.PathLike


def open_warehouse(spark: SparkSession, source: Source) -> Warehouse:
    return (
        source if isinstance(source, Warehouse) else Warehouse.in_folder(spark, source)
    )
