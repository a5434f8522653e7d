"""Licence notice detection with fuzzy matching to tolerate typos and OCR errors.

A notice allowing `k` edits is split into `k + 1` seeds, so at least one seed must match exactly.
A single Aho-Corasick pass locates all seeds, and fuzzy matching runs only around those hits.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cubewright.llm.batches import Columns, map_text_batches
from cubewright.llm.documents import select_keyed_texts


class Notice(NamedTuple):
    """A phrase that identifies a licence, and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


# Standard phrases for common licences. Easily confused names allow few or no edits.
NOTICES = (
    Notice("agpl", "affero general public license", 2),
    Notice("apache", "apache license", 1),
    Notice("apache", "licensed under the apache license version 2 0", 4),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "cc by"),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc0", "cc0 1 0"),
    Notice("gpl", "general public license", 2),
    Notice("lgpl", "lesser general public license", 2),
    Notice("mit", "mit license"),
    Notice("mit", "under the mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 3),
    Notice("reserved", "all rights reserved", 2),
)

# Lowercases A-Z and replaces non-alphanumeric ASCII bytes with spaces.
_NORMALISATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
_WORD = re.compile("[^ ]+")


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, and matched `notices`, ordered by position.

    Matching ignores ASCII punctuation and ASCII case. Each match has the notice's `label` and
    `phrase`, the number of `edits`, the index of its first `word`, and its `start` and exclusive
    `end` character offsets. All indices are zero-based. A missing word boundary counts as an edit.
    All exact matches are returned, even if they overlap; among overlapping fuzzy matches, only the
    best is kept. Null or empty text has no words and no matches.
    """
    notices = tuple(notices)
    _get_matcher(notices)

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        word_counts, matches = zip(
            *map(_get_matcher(notices).scan, batch["text"].to_pylist())
        )
        return {"n_words": word_counts, "notices": matches}

    match_schema = (
        "struct<label string, phrase string, edits int, word int, start int, end int>"
    )
    return map_text_batches(
        select_keyed_texts(docs),
        scan_batch,
        f"doc_id long, n_words long, notices array<{match_schema}>",
    )


class _Match(NamedTuple):
    start: int
    end: int
    edits: int
    notice: Notice


class _NoticeMatcher:
    """Matches notices in padded text, which has exactly one space before and after each word."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        if not notices:
            raise ValueError("there is no notice to look for")
        self._forms = {
            notice: _join_and_pad(_normalise_text(notice.phrase).split())
            for notice in notices
        }
        seeds = defaultdict(list)
        for notice, phrase in self._forms.items():
            n_seeds = notice.max_edits + 1
            if not 0 < 3 * n_seeds <= len(phrase):
                raise ValueError(
                    f"{notice.phrase!r} cannot be found with {notice.max_edits} edits"
                )
            for start, end in pairwise(
                len(phrase) * n // n_seeds for n in range(n_seeds + 1)
            ):
                seeds[phrase[start:end]].append((notice, end - 1))
        self._seeds = ahocorasick.Automaton()
        for seed, notice_offsets in seeds.items():
            self._seeds.add_word(seed, notice_offsets)
        self._seeds.make_automaton()
        self._patterns = {
            (notice, edits): regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")
            for notice, phrase in self._forms.items()
            for edits in range(1, notice.max_edits + 1)
        }

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        normalised = _normalise_text(text)
        words = normalised.split()
        padded = _join_and_pad(words)
        candidates = {
            (notice, seed_end - offset)
            for seed_end, notice_offsets in self._seeds.iter(padded)
            for notice, offset in notice_offsets
        }
        verified = (
            self._verify(padded, *candidate) for candidate in sorted(candidates)
        )
        matches = sorted(_resolve_overlaps(filter(None, verified)))
        return len(words), (
            list(_map_to_original_spans(matches, padded, normalised.decode()))
            if matches
            else []
        )

    def _verify(self, padded: str, notice: Notice, start: int) -> _Match | None:
        """Return the match with the fewest edits near the candidate offset `start`, if any."""
        end = start + len(self._forms[notice])
        if start >= 0 and padded.startswith(self._forms[notice], start):
            return _Match(start, end, 0, notice)
        for edits in range(1, notice.max_edits + 1):
            pattern = self._patterns[notice, edits]
            if match := pattern.search(padded, max(start - edits, 0), end + edits):
                return _Match(*match.span(), edits, notice)
        return None


@lru_cache(maxsize=4)
def _get_matcher(notices: tuple[Notice, ...]) -> _NoticeMatcher:
    return _NoticeMatcher(notices)


def _normalise_text(text: str) -> bytes:
    return text.encode().translate(_NORMALISATION_TABLE)


def _join_and_pad(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode()} "


def _resolve_overlaps(matches: Iterator[_Match]) -> list[_Match]:
    """Deduplicate matches sorted by notice and position. Adjacent matches share one space."""
    resolved: list[_Match] = []
    for match in matches:
        prev = resolved[-1] if resolved else None
        is_separate = (
            not prev
            or prev.notice != match.notice
            or match.start >= prev.end - 1 - match.edits
        )
        if is_separate or prev.edits == match.edits == 0:
            resolved.append(match)
        elif match.edits < prev.edits:
            resolved[-1] = match
    return resolved


def _map_to_original_spans(
    matches: list[_Match], padded: str, normalised: str
) -> Iterator[tuple]:
    """Map matches in the padded text to whole-word spans in the original text."""
    spans = [word.span() for word in _WORD.finditer(normalised)]
    starts, ends = np.array([word.span() for word in _WORD.finditer(padded)]).T.copy()
    for start, end, edits, notice in matches:
        first_word = int(ends.searchsorted(start, "right"))
        last_word = int(starts.searchsorted(end)) - 1
        yield notice.label, notice.phrase, edits, first_word, spans[first_word][
            0
        ], spans[last_word][1]
