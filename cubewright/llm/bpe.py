"""Byte-level BPE encoding and decoding with the vocabulary of a `tokenizers` JSON file.

The symbols of a word form a doubly linked list, and a priority queue orders candidate merges by
rank. Entries invalidated by an earlier merge are skipped, so encoding takes `O(n log n)` time even
for multi-megabyte words.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cubewright.filesystem import HadoopPath
from cubewright.llm.batches import (
    Columns,
    to_list_array,
    map_text_batches,
    sizes_to_offsets,
)
from cubewright.llm.documents import select_keyed_texts

# Per-worker token cache limits: maximum number of words, and maximum characters per word.
REMEMBERED_WORDS, REMEMBERED_CHARS = 690_000, 32

_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Outside Latin letters and common punctuation, casing and categories vary by Unicode version.
_UNICODE_VERSION_DEPENDENT = re.compile(r"[^\x00-\u024f\u2010-\u2027]")


def encode(
    docs: DataFrame, tokenizer_file: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, token `ids` and optionally the `decoded` text.

    No special tokens are inserted, and no truncation or padding is applied. Special token strings
    in the text are encoded as those tokens. Null or empty text produces no tokens.
    """
    codec = _broadcast_codec(docs.sparkSession, tokenizer_file)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = codec.value.encode(batch["text"].to_pylist())
        return {
            "ids": ids,
            "decoded": codec.value.decode(ids) if with_decoded else None,
        }

    schema = "doc_id long, ids array<int>" + ", decoded string" * with_decoded
    return map_text_batches(
        select_keyed_texts(docs).drop("text_key"), encode_batch, schema
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `decoded`. Skip null or unknown ids."""
    codec = _broadcast_codec(encoded.sparkSession, tokenizer_file)
    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>").alias("ids")
    return map_text_batches(
        encoded.select(F.col("doc_id").cast("long"), ids),
        lambda batch: {"decoded": codec.value.decode(batch["ids"])},
        "doc_id long, decoded string",
        by="ids",
    )


def _broadcast_codec(spark: SparkSession, path: str) -> Broadcast[Codec]:
    return spark.sparkContext.broadcast(Codec(HadoopPath(spark, path).read_text()))


class Codec:
    """A byte-level BPE encoder and decoder for one vocabulary."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        pre_tokenizer = config["pre_tokenizer"] or {}
        steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if (
            (model["type"], steps[-1].get("type")) != ("BPE", "ByteLevel")
            or steps[-1]["add_prefix_space"]
            or decoder not in (None, "ByteLevel")
            or any(map(model.get, unsupported))
        ):
            raise ValueError("only plain byte-level BPE vocabularies are supported")

        ids, alphabet = model["vocab"], _byte_alphabet()
        self._inner_ids = [ids[symbol] for symbol in alphabet]
        self._final_ids = [
            ids[symbol + (model["end_of_word_suffix"] or "")] for symbol in alphabet
        ]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(pairs)
        }
        self._merged = [ids[left + right] for left, right in pairs]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        # If no decoder is configured, tokens are output verbatim and separated by spaces.
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(alphabet)}
        to_bytes = (
            (lambda token: bytes(map(symbol_to_byte.get, token)))
            if decoder
            else str.encode
        )
        strings = {
            id: to_bytes(token)
            for token, id in ids.items()
            if token not in self._special
        }
        strings |= {id: token.encode() for token, id in self._special.items()}
        self._strings = pa.array(
            [strings.get(id, b"") for id in range(max(strings) + 1)]
        )
        self._separator = b"" if decoder else b" "

        self._splitting = json.dumps(
            config | {"model": model | {"vocab": {}, "merges": []}}
        )
        is_uncased = (config["normalizer"] or {}).get(
            "normalizers"
        ) == _LOWERCASE_NORMALIZERS
        splits_by_regex = (
            len(steps) == 2 and steps[0].get("invert") and not steps[1]["use_regex"]
        )
        has_fast_path = is_uncased and splits_by_regex
        self._word = (
            regex.compile(steps[0]["pattern"]["Regex"]) if has_fast_path else None
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        packed = [b"".join(self._packed_ids(text)) for text in texts]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return to_list_array(
            sizes_to_offsets([len(buf) // ids.itemsize for buf in packed]), ids
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        flat_ids = ids.flatten().to_numpy()
        offsets = ids.offsets.to_numpy()
        is_valid = (flat_ids >= 0) & (flat_ids < len(self._strings))
        strings = to_list_array(
            sizes_to_offsets(is_valid)[offsets - offsets[0]],
            self._strings.take(flat_ids[is_valid]),
        )
        joined = pc.binary_join(strings, self._separator).to_pylist()
        return [text.decode(errors="replace") for text in joined]

    def merge(self, word: bytes) -> list[int]:
        """Apply BPE merges to a word and return its token ids. Ties in rank merge left to right."""
        get_rank, size = self._ranks.get, len(word)
        # The trailing None is also at index -1, so it acts as a sentinel for both ends of the list.
        symbols = [*map(self._inner_ids.__getitem__, word), None]
        symbols[size - 1] = self._final_ids[word[-1]]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 2))
        ranks = map(get_rank, zip(symbols, symbols[1:]))
        queue = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapify(queue)
        while queue:
            rank, pos = heappop(queue)
            removed_pos = next_pos[pos]
            if get_rank((symbols[pos], symbols[removed_pos])) != rank:
                continue
            symbols[pos], symbols[removed_pos] = self._merged[rank], None
            left, right = prev_pos[pos], next_pos[removed_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := get_rank((symbols[left], symbols[pos]))) is not None:
                heappush(queue, (rank, left))
            if (rank := get_rank((symbols[pos], symbols[right]))) is not None:
                heappush(queue, (rank, pos))
        return [symbol for symbol in symbols if symbol is not None]

    def _packed_ids(self, text: str) -> Iterator[bytes]:
        for index, part in enumerate(self._special_strings.split(text)):
            if index % 2:
                yield array("i", [self._special[part]]).tobytes()
            else:
                yield b"".join(map(self._remembered.__getitem__, self._words(part)))

    def _words(self, text: str) -> list[str]:
        """Normalise and pre-tokenize text, using a regex fast path where the result is the same."""
        if self._word and not _UNICODE_VERSION_DEPENDENT.search(text):
            return self._word.findall(text.lower())
        if normalizer := self._splitter.normalizer:
            text = normalizer.normalize_str(text)
        return [
            text[a:b]
            for _, (a, b) in self._splitter.pre_tokenizer.pre_tokenize_str(text)
        ]

    @cached_property
    def _splitter(self) -> Tokenizer:
        return Tokenizer.from_str(self._splitting)

    @cached_property
    def _special_strings(self) -> re.Pattern[str]:
        longest_first = sorted(self._special, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    @cached_property
    def _remembered(self) -> _TokenCache:
        return _TokenCache(self.merge)


class _TokenCache(dict):
    """A cache of packed token ids by word, cleared when it reaches capacity."""

    def __init__(self, merge: Callable[[bytes], list[int]]) -> None:
        self._merge = merge

    def __missing__(self, word: str) -> bytes:
        packed = array("i", self._merge(word.encode())).tobytes()
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= REMEMBERED_CHARS:
            self[word] = packed
        return packed


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise a substitute from U+0100 up."""
    fallback = map(chr, count(256))
    return [
        c if c.isprintable() and c != " " else next(fallback)
        for c in map(chr, range(256))
    ]
