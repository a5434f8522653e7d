import random
from hashlib import sha256

import pytest

from cubewright.llm import substring_dedup
from cubewright.llm.queries import repeated_passages
from cubewright.llm.substring_dedup import dedup_substrings
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows,
    create_documents_df,
    apply_random_edits,
    generate_sentence,
)
from tests.support import data_folder


def brute_force_dedup_substrings(rows, width=20):
    seen_ngrams, results = set(), {}
    for row in corpus.sort_distinct_documents(rows):
        words, removed_positions = corpus.spaced_words(row[1]), set()
        for start, ngram in enumerate(corpus.ngrams(words, width)):
            if ngram in seen_ngrams:
                removed_positions.update(range(start, start + width))
            seen_ngrams.add(ngram)
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[row] = (
            row[0],
            len(words),
            len(removed_positions),
            corpus.positions_to_spans(removed_positions),
            deduped_text,
        )
    return [results[row] for row in rows]


def test_removes_only_words_in_previously_seen_ngrams(spark, as_if_large):
    passage = generate_sentence(1, 60).split()
    long_text = generate_sentence(2, 5000)
    rows = [
        (
            n,
            f"{generate_sentence(n, n)} {' '.join(passage[:n])}\n{generate_sentence(-n, 9)}",
        )
        for n in range(17, 24)
    ]
    rows += [
        (100 + n, apply_random_edits(generate_sentence(3, 200), n, n))
        for n in range(12)
    ]
    rows += [
        (200, long_text),
        (201, f"Again: {long_text}"),
        (202, f"{generate_sentence(4, 25)} " * 3),
    ]
    rows += [
        (300, " ".join(passage[30:40])),
        (301, " ".join(passage[40:])),
        (302, generate_sentence(1, 60)),
    ]
    rows += EDGE_CASE_ROWS
    assert_rows(
        dedup_substrings(create_documents_df(spark, rows)),
        brute_force_dedup_substrings(rows),
    )


@pytest.mark.parametrize("width", [1, 6])
def test_skewed_prefixes_and_ngrams_are_split_across_groups_and_batches(
    spark, monkeypatch, width
):
    monkeypatch.setattr(substring_dedup, "SMALL_WAVE_BYTES", 20_000)
    rng = random.Random(width)
    rows = [
        (doc_id, " ".join(rng.choices("aaaaaaabbc", k=doc_id % 50)))
        for doc_id in range(200)
    ]
    result_df = dedup_substrings(create_documents_df(spark, rows), width, group_size=60)
    assert_rows(result_df, brute_force_dedup_substrings(rows, width))


def test_sample_corpus_matches_brute_force(spark):
    expected = [
        (*id_and_counts, sha256(deduped_text.encode()).hexdigest())
        for *id_and_counts, _, deduped_text in brute_force_dedup_substrings(
            corpus.load_sample_rows()
        )
    ]
    assert_rows(repeated_passages(spark, data_folder("sf0.01")), expected)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3]], ids=["no rows", "no words"])
def test_handles_corpus_without_ngrams(spark, rows):
    assert_rows(
        dedup_substrings(create_documents_df(spark, rows)),
        brute_force_dedup_substrings(rows),
    )
