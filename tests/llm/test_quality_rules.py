import random
from collections import Counter

import pytest

from cubewright.llm.quality_rules import LabelModel, drop_low_quality, score_quality
from cubewright.llm.queries import quality_verdicts
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows,
    create_documents_df,
    generate_sentence,
)
from tests.support import data_folder

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def brute_force_quality_metrics(rows):
    for doc_id, text in rows:
        words = corpus.spaced_words(text)
        lines = list(filter(corpus.spaced_words, (text or "").split("\n")))
        trigrams = corpus.ngrams(words, 3)
        trigram_counts = Counter(trigrams)
        repeated_positions = {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
        n_symbols = sum(map((text or "").count, "#*$%&|<>"))
        base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
        n_dup_lines = len(lines) - len(set(lines))
        yield doc_id, len(words), len("".join(words)), n_symbols, n_dup_lines, len(
            repeated_positions
        ), base_failed


def test_metrics_match_brute_force_on_edge_cases(spark):
    rows = [
        (1, "a b"),
        (2, "a a a a"),
        (3, "x <y>\n \n \nx <y>\nx <y>\r\n#"),
        *EDGE_CASE_ROWS,
    ]
    rows += [
        (
            4 + n,
            f"{generate_sentence(1, 15)} {generate_sentence(2, 29 + n)} {generate_sentence(1, 15)}",
        )
        for n in range(2)
    ]
    assert_rows(
        score_quality(create_documents_df(spark, rows)).select(METRIC_COLUMNS),
        brute_force_quality_metrics(rows),
    )


def test_sample_corpus_metrics_are_exact_and_verdicts_agree_with_labels(spark):
    verdicts_df = quality_verdicts(spark, data_folder("sf0.01"))
    assert_rows(
        verdicts_df.select(METRIC_COLUMNS),
        brute_force_quality_metrics(corpus.load_sample_rows()),
    )
    assert verdicts_df.where("base_failed and kept").isEmpty()
    labels = dict(corpus.load_sample_rows("labels", "doc_id", "quality"))
    labeled_rows = [
        row
        for row in verdicts_df.where("not base_failed").collect()
        if row.doc_id in labels
    ]
    confusion_matrix = Counter((labels[row.doc_id], row.kept) for row in labeled_rows)
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] >= 9 * confusion_matrix[0, True] + 10
    )


def test_label_model_estimates_accuracies_without_labels(spark):
    rng = random.Random(3)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.7, "d": 0.55}

    def sample_votes(true_label):
        signs = (
            1 if rng.random() < accuracy else -1 for accuracy in accuracies.values()
        )
        return [true_label * sign * (rng.random() < 0.7) for sign in signs]

    rows = [sample_votes(1 if rng.random() < 0.75 else -1) for _ in range(20_000)]
    model = LabelModel.fit(spark.createDataFrame(rows, list(accuracies)))
    assert model.accuracies == pytest.approx(accuracies, abs=0.025)
    assert model.good_share == pytest.approx(0.75, abs=0.025)


def test_single_negative_vote_does_not_drop_document(spark):
    clean_rows = [(n, generate_sentence(n, 80)) for n in range(30)]
    repeated_lines_row = (
        30,
        "\nOh my.\n".join(generate_sentence(n, 30) for n in range(40, 45)),
    )
    low_quality_rows = [
        (40 + n, generate_sentence(n, 80).upper().replace(" ", "!!# "))
        for n in range(4)
    ]
    docs_df = create_documents_df(
        spark, [*clean_rows, repeated_lines_row, *low_quality_rows]
    )
    assert (
        score_quality(docs_df).where("doc_id = 30").first().votes.repeated_lines == -1
    )
    assert_rows(drop_low_quality(docs_df), docs_df.where("doc_id <= 30").collect())


def test_empty_corpus_returns_no_rows(spark):
    assert score_quality(create_documents_df(spark, [])).count() == 0
