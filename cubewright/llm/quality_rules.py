"""Document quality scoring by weighted rule voting. No Python code runs on executors.

Each rule votes good or bad, or abstains. Expectation-maximisation estimates each rule's accuracy
from agreement between rules across the corpus, without labels (Dawid and Skene, 1979; Ratner et
al., NeurIPS 2016). Rules need not all pass, so one unreliable rule cannot override the others.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubewright.llm.documents import (
    DOC_KEY,
    WHITESPACE_WORD_PATTERN,
    select_keyed_texts,
    split_words,
    exclude_documents,
)
from cubewright.scratch import materialised


class Rule(NamedTuple):
    """SQL predicates over the columns of `text_signals`. The rule abstains if neither is true."""

    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


RULES = {
    "symbols": Rule("n_symbols > 0.25 * n_words", "n_symbols < 0.02 * n_words"),
    "letters": Rule(
        "n_non_letters > 0.2 * word_chars", "n_non_letters < 0.08 * word_chars"
    ),
    "function_words": Rule(
        "n_short_words < 0.05 * n_words", "n_short_words > 0.15 * n_words"
    ),
    "sentences": Rule(
        "n_closed_lines < 0.2 * n_lines", "n_closed_lines > 0.7 * n_lines"
    ),
    "letterless_words": Rule("n_letterless_words > 0.2 * n_words"),
    "shouting": Rule("n_shouted_words > 0.3 * n_words"),
    "punctuation_runs": Rule("n_punctuation_runs > 0.2 * n_words"),
    "word_length": Rule("word_chars < 3 * n_words or word_chars > 12 * n_words"),
    "repeated_lines": Rule("n_dup_lines > 0.3 * n_lines"),
    "repeated_words": Rule("n_repeat_words > 0.3 * n_words"),
}

# Prior on each rule's accuracy, and its weight as a pseudo-count of votes.
ASSUMED_ACCURACY, ASSUMED_VOTES = 0.8, 10
# There are at most 3 ** n_rules vote patterns, and only their counts are collected to the driver.
MAX_RULES = 12


def score_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return each row's `text_signals`, `votes`, probability of good `quality`, and filter flags.

    `base_failed` is true if a document has fewer than `min_words` words (including null or empty
    text) or more than `max_repeat_percent` of its words are repeated. Otherwise, `kept` is true if
    its probability is at least `min_probability`.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules can vote, not {len(rules)}")
    votes = F.struct(*(rule.vote().alias(name) for name, rule in rules.items()))
    with_votes = text_signals(docs).withColumn("votes", votes)
    model = LabelModel.fit(with_votes.select("votes.*"))
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    quality = model.probability(F.col("votes"))
    return with_votes.withColumns(
        {
            "quality": quality,
            "base_failed": failed,
            "kept": ~failed & (quality >= min_probability),
        }
    )


def drop_low_quality(docs: DataFrame, **settings) -> DataFrame:
    """Return the rows of `docs` that pass `score_quality` with the given settings."""
    return exclude_documents(docs, score_quality(docs, **settings).where("not kept"))


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: Mapping[str, float]

    @classmethod
    def fit(cls, votes: DataFrame, tolerance: float = 1e-8) -> LabelModel:
        """Fit on all rows of `votes`, which has one column per rule with values 1, -1 or 0."""
        pattern_counts = sorted(
            map(tuple, votes.groupBy(*votes.columns).count().collect())
        )
        table = np.array(pattern_counts, float).reshape(-1, len(votes.columns) + 1)
        patterns, counts = table[:, :-1], table[:, -1]
        estimate = np.append(0.5, np.full(patterns.shape[1], ASSUMED_ACCURACY))
        delta = 1.0
        while delta > tolerance:
            weights = _log_odds(estimate)
            p_good = 1 / (1 + np.exp(-weights[0] - patterns @ weights[1:]))
            n_correct = (counts * p_good) @ (patterns > 0) + (counts * (1 - p_good)) @ (
                patterns < 0
            )
            n_votes = counts @ (patterns != 0)
            accuracies = (n_correct + ASSUMED_ACCURACY * ASSUMED_VOTES) / (
                n_votes + ASSUMED_VOTES
            )
            # A rule that does worse than chance is ignored, not inverted.
            updated = np.append(
                (counts @ p_good + 1) / (counts.sum() + 2), accuracies.clip(0.5)
            )
            estimate, delta = updated, np.abs(updated - estimate).max()
        return cls(float(estimate[0]), dict(zip(votes.columns, estimate[1:].tolist())))

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its `votes` struct."""
        evidence = (
            votes[name] * float(_log_odds(p)) for name, p in self.accuracies.items()
        )
        return 1 / (1 + F.exp(-sum(evidence, F.lit(float(_log_odds(self.good_share))))))


def _log_odds(probability):
    return np.log(probability / (1 - probability))


@materialised
def text_signals(docs: DataFrame) -> DataFrame:
    """Return each row's key and the counts used by the rules. Words are split on ASCII whitespace.

    Only lines containing a word are counted. `n_dup_lines` counts duplicates of an earlier line,
    and `n_repeat_words` counts words in a word trigram that occurs more than once in the text.
    """
    words, lines = F.col("words"), F.col("lines")

    def count_matches(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern))

    def has_terminal_punctuation(line: Column) -> Column:
        return F.right(line, F.lit(4)).rlike(r"[.!?…。؟]\p{P}?\s*$")

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.col("n_repeat_words"),
        "n_lines": F.size(lines),
        "n_closed_lines": F.size(F.filter(lines, has_terminal_punctuation)),
        "n_non_letters": count_matches(r"[^\p{L}\s\p{M}]"),
        "n_short_words": F.size(
            F.filter(words, lambda word: F.length(word).isin(2, 3))
        ),
        "n_letterless_words": count_matches(r"\s[^\p{L}\s]++(?!\S)"),
        "n_shouted_words": count_matches(r"\p{Lu}\p{Lu}+"),
        "n_punctuation_runs": count_matches(r"\p{Punct}\p{Punct}+"),
    }
    tokenised = select_keyed_texts(docs).withColumns(
        {
            "words": split_words("text"),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WHITESPACE_WORD_PATTERN)
            ),
        }
    )
    return _with_repeated_word_count(tokenised).select(
        *DOC_KEY, *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _with_repeated_word_count(df: DataFrame) -> DataFrame:
    """Add `n_repeat_words`. Trigrams are sorted by hash, and by text only where hashes tie."""
    words = F.col("words")

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def unpack_trigram(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("run"), start.alias("at")
        )

    placeholders = F.array_repeat(F.lit(0), F.size(words) - 2)
    packed_keys = F.transform(
        placeholders,
        lambda _, start: F.shiftleft(F.hash(*get_trigram(start)).cast("long"), 32)
        + start,
    )
    candidates = F.transform(
        _filter_tied_elements(F.col("marks"), lambda key: F.shiftright(key, 32)),
        unpack_trigram,
    )
    repeated = _filter_tied_elements(F.col("suspects"), lambda trigram: trigram["run"])
    word_indices = F.transform(
        repeated, lambda trigram: F.sequence(trigram["at"], trigram["at"] + 2)
    )
    return (
        df.withColumn("marks", F.sort_array(packed_keys))
        .withColumn("suspects", F.sort_array(candidates))
        .withColumn("n_repeat_words", F.size(F.array_distinct(F.flatten(word_indices))))
    )


def _filter_tied_elements(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that share a key with an adjacent element."""
    return F.filter(
        sorted_array,
        lambda x, i: key(x).isin(
            key(F.get(sorted_array, i - 1)), key(F.get(sorted_array, i + 1))
        ),
    )
