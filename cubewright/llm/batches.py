"""Vectorised processing of small Arrow batches of text inside Spark tasks."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from threading import Lock
from typing import Any, NamedTuple
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from cubewright.filesystem import TemporaryFolder
from cubewright.scratch import get_shared_folder

Columns = Mapping[str, Any]

# Soft batch size limit and estimated per-row overhead. The row that crosses the limit is included.
BATCH_BYTES, ROW_BYTES = 1 << 21, 256
# By default, Spark decodes thousands of texts at a time and sends Python batches of up to 64 MB.
SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.inMemoryColumnarStorage.batchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * BATCH_BYTES),
}

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to batches limited by the byte size of column `by`, not just by row count.

    That column holds strings, or arrays that represent texts. Columns in `schema` that `func` does
    not return are passed through from the input. Invalid UTF-8 is replaced with U+FFFD.
    """
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    if isinstance(df.schema[by].dataType, StringType):
        df = df.withColumn(by, F.make_valid_utf8(by))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch, batch[by], batch_bytes):
                inputs = dict(zip(chunk.schema.names, chunk.columns))
                yield pa.RecordBatch.from_pydict(
                    inputs | dict(func(chunk)), arrow_schema
                )

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame, group_col: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to each group. The caller is responsible for bounding the group size."""
    ship_library(df.sparkSession)
    return df.groupBy(group_col).applyInArrow(lambda table: func(table), schema)


def _split_batch(
    batch: pa.RecordBatch, texts: pa.Array, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    is_array = pa.types.is_list(texts.type)
    lengths = pc.list_value_length(texts) if is_array else pc.binary_length(texts)
    sizes = lengths.to_numpy().astype(np.int64) * (8 if is_array else 1) + ROW_BYTES
    starts = np.flatnonzero(run_start_mask((sizes.cumsum() - sizes) // max_bytes))
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on every executor, including those that start later."""
    package = Path(__file__).parents[1]
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        target = (
            TemporaryFolder(spark, get_shared_folder(spark), "library")
            / f"{package.name}.zip"
        )
        target.create_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(str(target))
        _shipped_contexts.add(spark.sparkContext)


class TokenizedTexts(NamedTuple):
    """The words of several texts in a flat array. Text `i` spans `offsets[i]:offsets[i + 1]`."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        tokenized = cls(word_lists.values, word_lists.offsets.to_numpy())
        return tokenized.only(pc.binary_length(tokenized.values).to_numpy() > 0)

    def only(self, mask: np.ndarray) -> TokenizedTexts:
        return TokenizedTexts(
            self.values.filter(mask), sizes_to_offsets(mask)[self.offsets]
        )

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        encoded = self.values.dictionary_encode()
        vocab = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        return hashes[encoded.indices.to_numpy()]

    def joined(self) -> pa.Array:
        """Join the words of each text with single spaces."""
        return pc.binary_join(
            to_list_array(self.offsets, self.values.cast(pa.string())), " "
        )


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of every sliding window of `width` hashes."""
    count = max(len(hashes) - width + 1, 0)
    ngrams = np.zeros(count, np.uint64)
    for offset in range(width):
        ngrams += hashes[offset : offset + count]
        ngrams *= np.uint64(0x9E3779B97F4A7C15)
        ngrams ^= ngrams >> np.uint64(32)
    return ngrams


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    starts = np.flatnonzero(run_start_mask(sorted_values))
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def sizes_to_offsets(sizes: Any) -> np.ndarray:
    """Convert consecutive slice sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(offsets: np.ndarray, values: Any) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
