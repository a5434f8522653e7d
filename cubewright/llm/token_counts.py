"""Count SentencePiece tokens without materialising them.

Texts are split into chunks at arbitrary offsets, and the chunks of long texts are rebalanced across
the cluster. Each chunk is reduced to a small transducer state map, and a prefix scan composes the
maps of each text.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.filesystem import HadoopPath
from cubewright.llm.batches import Columns, map_text_batches
from cubewright.llm.documents import DOC_KEY, select_keyed_texts
from cubewright.llm.transducer import CountingTransducer, StateMap, prefix_scan

# Maximum number of bytes a UTF-8 character can extend past the chunk it starts in.
_CHUNK_OVERLAP_BYTES = 3


def count_tokens(
    docs: DataFrame, model_file: str, chunk_bytes: int = 1 << 15
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `running_tokens` for each row.

    Counts match the SentencePiece library, excluding BOS and EOS tokens, regardless of chunk size.
    `running_tokens` holds the token count of the text truncated after each chunk, which shows where
    to truncate it to fit a token budget. Null or empty text has zero bytes and zero tokens.
    """
    if chunk_bytes <= _CHUNK_OVERLAP_BYTES:
        raise ValueError("a chunk must be able to hold any character")
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(
        _TokenizerModel(HadoopPath(spark, model_file).read_bytes())
    )

    def compute_state_maps(batch: pa.RecordBatch) -> Columns:
        transducer = broadcast_model.value.transducer
        chunks = (
            _decode_chunk(chunk, chunk_bytes) for chunk in batch["text"].to_pylist()
        )
        state_maps = map(transducer.state_map, chunks, batch["number"].to_numpy() == 0)
        return {
            "map": [
                json.dumps(state_map, ensure_ascii=False) for state_map in state_maps
            ]
        }

    def compute_running_tokens(batch: pa.RecordBatch) -> Columns:
        compose = broadcast_model.value.transducer.compose
        scans = (
            prefix_scan([*map(_parse_state_map, json_maps)], compose)
            for json_maps in batch["maps"].to_pylist()
        )
        return {
            "running_tokens": [
                [prefix.count for prefix in prefixes] for prefixes in scans
            ]
        }

    texts = select_keyed_texts(docs).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    long_texts = texts.where(F.col("n_bytes") > chunk_bytes)
    chunks = _split_into_chunks(
        texts.where(F.col("n_bytes") <= chunk_bytes), chunk_bytes
    ).union(_split_into_chunks(long_texts, chunk_bytes).hint("rebalance"))
    doc_schema = "doc_id long, text_key long, n_bytes long"
    state_maps = map_text_batches(
        chunks, compute_state_maps, f"{doc_schema}, number int, map string"
    )
    maps_by_doc = state_maps.groupBy(*DOC_KEY, "n_bytes").agg(
        F.sort_array(F.collect_set(F.struct("number", "map")))["map"].alias("maps"),
        F.count_if(F.col("number") == 0).alias("rows"),
    )
    schema = f"{doc_schema}, rows long, running_tokens array<long>"
    token_counts = map_text_batches(
        maps_by_doc, compute_running_tokens, schema, by="maps"
    )
    return token_counts.withColumn(
        "row", F.explode(F.sequence(F.lit(1), "rows"))
    ).select(
        "doc_id",
        "n_bytes",
        F.element_at("running_tokens", -1).alias("n_tokens"),
        "running_tokens",
    )


@dataclass
class _TokenizerModel:
    """A serialised SentencePiece model, compiled once per worker and reused across tasks."""

    content: bytes

    @cached_property
    def transducer(self) -> CountingTransducer:
        return CountingTransducer(self.content)


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    content = F.col("content")
    starts = F.sequence(
        F.lit(1), F.greatest(F.length(content), F.lit(1)), F.lit(chunk_bytes)
    )
    chunks = F.transform(
        starts,
        lambda start: F.substring(content, start, chunk_bytes + _CHUNK_OVERLAP_BYTES),
    )
    return texts.withColumn("content", F.col("text").cast("binary")).select(
        *DOC_KEY, "n_bytes", F.posexplode(chunks).alias("number", "text")
    )


def _decode_chunk(chunk: bytes, size: int) -> str:
    """Decode the characters that start within the first `size` bytes."""
    while size < len(chunk) and chunk[size] & 0xC0 == 0x80:
        size += 1
    return chunk[:size].decode(errors="ignore").replace("▁", " ")


def _parse_state_map(written: str) -> StateMap:
    head, count, state = json.loads(written)
    return StateMap(head, count, state and tuple(map(tuple, state)))
