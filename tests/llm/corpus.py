"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_folder

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    text_key row node root words lines kept start length count label score n_words ids first runs
""".split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_SYLLABLES = "ba ke mi lo tu ra sen dor pli vä ñu tè gha wi zo fy".split()


def generate_sentence(
    seed: int, n_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate a sentence of synthetic words, about a third of which have one syllable."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.choice((1, 3, 4)))) for _ in range(n_words)
    )
    return " ".join(words).capitalize() + "."


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Randomly replace, delete or duplicate words in `text`."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            ([f"x{rng.random():.5f}"], [], [words[pos]] * 2)
        )
    return " ".join(words)


EDGE_CASE_ROWS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f "),
    (9004, "one"),
    (9005, "ONE"),
    (
        9006,
        "İstanbul ΟΔΟΣ Ǆ ß \N{KELVIN SIGN} e\N{COMBINING ACUTE ACCENT} \xa0\x85\x1c\x00",
    ),
    (9011, "中文，不分词。\N{LINE SEPARATOR}😀\N{ZERO WIDTH JOINER}👧 ▁ مرحبا"),
    (9007, generate_sentence(9007, 70)),
    (9007, generate_sentence(9007, 70)),
    (9008, generate_sentence(90081, 60)),
    (9008, generate_sentence(90082, 60)),
    (None, generate_sentence(9009, 55)),
    (None, generate_sentence(9007, 70)),
    (None, None),
    (-5, "a " * 300),
    (2**62, "x" * 40_000),
    (9010, "\n".join(generate_sentence(seed, 400) for seed in range(9100, 9160))),
]


def create_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to expose name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(table).withColumns(extra_columns)


def load_sample_rows(
    table: str = "documents", *columns: str, size: str = "sf0.01"
) -> list[tuple]:
    columns = columns or ("doc_id", "text")
    arrow_table = pq.read_table(f"{data_folder(size)}/{table}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def sort_distinct_documents(rows: Iterable[Document]) -> list[Document]:
    """Return the distinct documents sorted by ID, nulls last."""
    return sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(map(_to_hashable, actual.collect()))
    expected_counts = Counter(map(_to_hashable, expected))
    surplus = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not surplus and not missing
    ), f"surplus {surplus!s:.600}, missing {missing!s:.600}"


def _to_hashable(value):
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def tokenize_words(text: str | None) -> list[str]:
    return re.findall("[a-z0-9\x80-\U0010ffff]+", lower(text))


def ngrams(items: Sequence, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def find_connected_components(sets: Sequence[set], threshold_pct: int) -> list[int]:
    """Label each set with the lowest index in its component, using all-pairs Jaccard similarity."""
    labels = list(range(len(sets)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if (
            a
            and b
            and 100 * (overlap := len(a & b))
            >= threshold_pct * (len(a) + len(b) - overlap)
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels
