"""A deterministic finite-state transducer that counts tokens for a SentencePiece BPE vocabulary.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is the encoding
of its own text. The last token of a prefix is therefore determined by the pieces that end there and
the tokens preceding them, which takes only finitely many states. Each transition reads a character
and emits the change in token count, which is zero or negative if the character triggers a merge.

Real text reaches only a tiny fraction of the states, so transitions are compiled lazily.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple, TypeVar

from sentencepiece import SentencePieceProcessor

# One entry per partially matched piece: the text matched so far, the previous token if relevant,
# and the token count at the start of the piece relative to the current count.
State = tuple[tuple[str, str, int], ...]
START_STATE: State = (("", "", 0),)

# Per-worker cache limits. The state cache is cleared when it is full.
MAX_STATES = 250_000
MAX_PAIRS = 1 << 17
MAX_WORDS = 1 << 16
MAX_WORD_CHARS = 64

_WORD = re.compile(" *[^ ]+| +")
_NO_MERGE = float("-inf")

T = TypeVar("T")


class StateMap(NamedTuple):
    """The effect of a text chunk on the transducer, for any entry state.

    A reset point lies between two characters that are not adjacent in any piece. There, all states
    behave like `START_STATE`, so only the `head` before the first reset depends on the entry state.
    The rest emits `count` and ends in state `exit`. If the chunk has no reset point, `head` is the
    whole chunk and `exit` is None.
    """

    head: str
    count: int = 0
    exit: State | None = None


class _Transitions(dict):
    """A state's lazy transition table: character -> (next state's table, token count delta)."""

    __slots__ = ("state", "compile")

    def __missing__(self, character: str) -> tuple[_Transitions, int]:
        self[character] = transition = self.compile(self.state, character)
        return transition


class CountingTransducer:
    """Token counter for text whose SentencePiece space markers have been replaced by spaces."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self._scores = {
            processor.id_to_piece(piece_id).replace("▁", " "): processor.get_score(
                piece_id
            )
            for piece_id in range(len(processor))
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        self._open = {
            piece[:end]: piece[:end]
            for piece in self._scores
            for end in range(1, len(piece))
        }
        self._joinable = {a + b for piece in self._scores for a, b in pairwise(piece)}
        self._compiled: dict[State, _Transitions] = {}
        self._compile = self._transition
        self._may_follow = lru_cache(MAX_PAIRS)(self._encodes_as_pair)
        self._short_word = lru_cache(MAX_WORDS)(
            lambda word: self.run(START_STATE, word)[1]
        )

        probe = "Unmistakably  ｗide ﬁnds\t\U0010fffd "
        if (
            processor.normalize(probe) != f" {probe}".replace(" ", "▁")
            or self.run(START_STATE, f" {probe}")[1] != len(processor.encode(probe))
            or any(a != " " == b for a, b in self._joinable)
        ):
            raise ValueError(
                "the model must be BPE with byte fallback and no normalisation"
            )

    def run(self, state: State, text: str) -> tuple[State, int]:
        """Consume `text` from `state` and return the final state and total token count delta."""
        transitions = self._transitions_of(state)
        total = 0
        for character in text:
            transitions, delta = transitions[character]
            total += delta
        return transitions.state, total

    def state_map(self, chunk: str, is_first: bool) -> StateMap:
        """Build a chunk's map. A text's first chunk starts in `START_STATE` with a leading space."""
        if is_first:
            head, rest = "", chunk and f" {chunk}"
        else:
            pairs = enumerate(map("".join, pairwise(chunk)), 1)
            reset_index = next(
                (i for i, pair in pairs if pair not in self._joinable), None
            )
            if reset_index is None:
                return StateMap(chunk)
            head = chunk[:reset_index]
            rest = chunk[reset_index:]
        # Every word starts at a reset point, so the counts of frequent words can be cached.
        *words, tail = _WORD.findall(rest) or [""]
        if max(map(len, words), default=0) > MAX_WORD_CHARS:
            words, tail = [], rest
        state, delta = self.run(START_STATE, tail)
        return StateMap(head, sum(map(self._short_word, words)) + delta, state)

    def compose(self, first: StateMap, second: StateMap) -> StateMap:
        """Compose the state maps of two consecutive chunks. This operation is associative."""
        if first.exit is None:
            return second._replace(head=first.head + second.head)
        state, delta = self.run(first.exit, second.head)
        return StateMap(
            first.head, first.count + delta + second.count, second.exit or state
        )

    def _transitions_of(self, state: State) -> _Transitions:
        transitions = self._compiled.get(state)
        if transitions is None:
            if len(self._compiled) >= MAX_STATES:
                while self._compiled:
                    self._compiled.popitem()[1].clear()
            self._compiled[state] = transitions = _Transitions()
            transitions.state, transitions.compile = state, self._compile
        return transitions

    def _transition(self, state: State, character: str) -> tuple[_Transitions, int]:
        last_token = state[-1][1]
        candidates = [
            (text + character, prev_token, count)
            for text, prev_token, count in state[:-1]
        ]
        candidates.append(
            (
                character,
                last_token if last_token[-1:] + character in self._joinable else "",
                0,
            )
        )
        # Exactly one candidate is the last token. Fall back to the character if no longer one is.
        for token, prev_token, count in candidates:
            if (
                token == character
                or token in self._scores
                and self._may_follow(prev_token, token)
            ):
                break
        delta = count + (1 if token in self._scores else len(token.encode()))
        partial_matches = [
            (self._open[text], prev_token, count - delta)
            for text, prev_token, count in candidates
            if text in self._open
        ]
        return self._transitions_of((*partial_matches, ("", token, 0))), delta

    def _encodes_as_pair(self, prev_token: str, token: str) -> bool:
        """Return whether BPE encodes the concatenation of two pieces as those same pieces."""
        get_score = self._scores.get
        symbols = list(prev_token + token)
        scores = [get_score(a + b, _NO_MERGE) for a, b in pairwise(symbols)]
        while scores and (best_score := max(scores)) > _NO_MERGE:
            i = scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del scores[i]
            if i > 0:
                scores[i - 1] = get_score(symbols[i - 1] + symbols[i], _NO_MERGE)
            if i < len(scores):
                scores[i] = get_score(symbols[i] + symbols[i + 1], _NO_MERGE)
        return symbols[-1] == token and len(symbols) == 1 + bool(prev_token)


def prefix_scan(items: Sequence[T], combine: Callable[[T, T], T]) -> list[T]:
    """Compute an inclusive scan of an associative operation in log depth (Ladner and Fischer)."""
    if len(items) < 2:
        return list(items)
    prefixes = list(items)
    prefixes[1::2] = pair_prefixes = prefix_scan(
        list(map(combine, items[::2], items[1::2])), combine
    )
    prefixes[2::2] = list(map(combine, pair_prefixes, items[2::2]))
    return prefixes
