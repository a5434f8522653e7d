from collections import defaultdict
from hashlib import sha256

import pytest

from cubewright.llm.decontamination import drop_contaminated, find_contamination
from cubewright.llm.queries import benchmark_overlap
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows,
    create_documents_df,
    generate_sentence,
)
from tests.support import data_folder


def brute_force_decontaminate(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := corpus.tokenize_words(text):
            for ngram in corpus.ngrams(words, min(10, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    widths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = corpus.tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for width in widths:
            for start, ngram in enumerate(corpus.ngrams(words, width)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(matched_positions), corpus.positions_to_spans(
            matched_positions
        ), sorted(matched_ids - {None})


def create_benchmark_df(spark, items):
    return create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def test_finds_all_shared_ngrams_and_ignores_shorter_overlaps(spark, as_if_large):
    words = generate_sentence(1, 40).split()
    items = [
        (10, generate_sentence(1, 40)),
        (10, generate_sentence(1, 40)),
        (9, " ".join(words[25:])),
        (3, "One!"),
    ]
    items += [
        (4, generate_sentence(4, 3)),
        (5, generate_sentence(5, 7)),
        (None, generate_sentence(6, 12)),
        (7, None),
        (8, "?!"),
    ]
    items += [(11, "a " * 12)]
    rows = [
        (n, f"{generate_sentence(-n, n)} {', '.join(words[n : n + 9 + n % 3])}")
        for n in range(1, 32)
    ]
    rows += [
        (100 + n, f"{generate_sentence(n, 12)}\n{generate_sentence(4, 3)}")
        for n in (4, 5, 6)
    ] + EDGE_CASE_ROWS
    actual = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert_rows(actual, brute_force_decontaminate(rows, items))


def test_benchmark_overlap_matches_brute_force_on_sample_corpus(spark):
    items = corpus.load_sample_rows("benchmark", "item_id", "text")
    expected = []
    for doc_id, n_words, n_matched_words, _, matched_ids in brute_force_decontaminate(
        corpus.load_sample_rows(), items
    ):
        digest = sha256(",".join(sorted(map(str, matched_ids))).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                n_matched_words,
                len(matched_ids),
                digest,
                n_matched_words > 0,
            )
        )
    assert_rows(benchmark_overlap(spark, data_folder("sf0.01")), expected)


@pytest.mark.parametrize("rows, items", [([], [(1, "one")]), (EDGE_CASE_ROWS, [])])
def test_empty_corpus_or_benchmark_drops_no_documents(spark, rows, items):
    docs = create_documents_df(spark, rows)
    assert_rows(
        drop_contaminated(docs, create_benchmark_df(spark, items)), docs.collect()
    )
