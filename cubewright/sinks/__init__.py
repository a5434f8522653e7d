"""Output tables backed by a folder, the Spark catalog or a SQL database."""

from cubewright.sinks.catalog import CatalogTable
from cubewright.sinks.folder import ConcurrentWriteError, FolderTable
from cubewright.sinks.table import Table, UncertainLoadError

__all__ = [
    "CatalogTable",
    "ConcurrentWriteError",
    "FolderTable",
    "Table",
    "UncertainLoadError",
]
