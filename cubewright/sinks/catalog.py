"""A table in the Spark catalog."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cubewright.identifiers import validate_identifier
from cubewright.schemas import conform_to_schema, create_empty_df


class CatalogTable:
    """A Spark catalog table identified by `name`.

    `recreate` requires `folder`. It creates an external Parquet table in a new subfolder and
    leaves the dropped table's files in place.
    """

    def __init__(
        self, spark: SparkSession, name: str, folder: str | None = None
    ) -> None:
        self._spark = spark
        self._folder = folder
        parts = validate_identifier(name).split(".")
        defaults = [spark.catalog.currentCatalog(), spark.catalog.currentDatabase()]
        self.name = ".".join(defaults[: max(3 - len(parts), 0)] + parts)

    def __repr__(self) -> str:
        return f"CatalogTable({self.name!r})"

    def __eq__(self, other: object) -> bool:
        return (
            isinstance(other, CatalogTable) and self.name.lower() == other.name.lower()
        )

    def __hash__(self) -> int:
        return hash(self.name.lower())

    def read(self) -> DataFrame:
        return self._spark.read.table(self.name)

    def recreate(self, schema: StructType) -> None:
        catalog = self._spark.catalog
        if self._folder is None:
            raise ValueError(f"{self!r} needs a folder to be recreated in")
        if (
            catalog.tableExists(self.name)
            and catalog.getTable(self.name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{self!r} is not external, so dropping it would delete its files"
            )
        self._spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        location = f"{self._folder}/{uuid4().hex}"
        create_empty_df(self._spark, schema).write.saveAsTable(
            self.name, format="parquet", path=location
        )

    def append(self, df: DataFrame) -> None:
        conform_to_schema(df, self.read().schema, repr(self)).write.insertInto(
            self.name
        )
