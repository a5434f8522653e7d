import random

import pytest

from cubewright.llm.licenses import Notice, scan_licenses
from cubewright.llm.queries import license_report
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows,
    create_documents_df,
    generate_sentence,
)

LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def brute_force_detect_licenses(rows):
    for doc_id, text in rows:
        words = corpus.tokenize_words(text)
        matches = [
            (start, label)
            for phrase, label in LICENSE_PHRASES.items()
            for start, ngram in enumerate(corpus.ngrams(words, len(phrase.split())))
            if " ".join(ngram) == phrase
        ]
        offsets = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        first_offset = min(offsets, default=None)
        last_offset = max(offsets, default=None)
        yield doc_id, len(words), len(matches), first_offset, last_offset, labels


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance between `pattern` and any substring of `text`."""
    costs = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_costs, costs = costs, [i]
        for j, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (text_char != pattern_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return min(costs)


def test_report_counts_all_exact_matches(spark, tmp_path):
    texts = ["CC-BY cc by,cc\nBY", "acc by cc bye", "ALL RIGHTS RESERVED" * 2, "écc by"]
    texts += [
        "all rights reserved. all rights reserved al rights reserved all rights reserved"
    ]
    texts += ["Generál Public Licence", "(General_Public_License)"]
    rows = [*enumerate(texts, 5000), *EDGE_CASE_ROWS, *corpus.load_sample_rows()]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = license_report(spark, str(tmp_path))
    assert_rows(report_df.drop("labels", "score"), brute_force_detect_licenses(rows))
    fuzzy_df = report_df.where("doc_id in (5005, 5006, 9001)").select(
        "base_labels", "labels", "score"
    )
    assert_rows(fuzzy_df, [("", "gpl", 1 - 2 / 22), ("gpl", "gpl", 1.0), ("", "", 0.0)])


def test_notice_matches_only_within_max_edit_distance(spark):
    # The notices are intentionally corrupted.
    notice = Notice("mit", "permission is hereby granted", 3)
    rng = random.Random(4)
    rows = []
    for doc_id in range(400):
        chars = list(notice.phrase)
        for _ in range(doc_id % 6):
            pos = rng.randrange(len(chars))
            chars[pos : pos + 1] = rng.choice(("", "q", " ", "é" + chars[pos]))
        rows.append(
            (
                doc_id,
                f"{generate_sentence(doc_id, doc_id % 4)} {''.join(chars)} {generate_sentence(-doc_id, doc_id % 3)}",
            )
        )
    normalized_texts = {
        doc_id: f" {' '.join(corpus.tokenize_words(text))} " for doc_id, text in rows
    }
    edit_distances = {
        doc_id: min_substring_edit_distance(f" {notice.phrase} ", text)
        for doc_id, text in normalized_texts.items()
    }
    result_df = scan_licenses(create_documents_df(spark, rows), [notice]).select(
        "doc_id", "notices.edits"
    )
    assert_rows(
        result_df,
        [
            (doc_id, [distance] * (distance <= 3))
            for doc_id, distance in edit_distances.items()
        ],
    )


def test_span_offsets_refer_to_original_text(spark):
    # The misspelling is intentional.
    text = "Ünï 😀 -- ©2020.  All   Rihts\nReserved!  The end"
    (match,) = scan_licenses(create_documents_df(spark, [(1, text)])).first().notices
    assert (match.label, match.edits, match.word) == ("reserved", 1, 3)
    assert text[match.start : match.end] == "All   Rihts\nReserved"


def test_scan_handles_invalid_utf8(spark):
    # The invalid UTF-8 byte is intentional.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(x'ff') || ' CC BY' AS text")
    assert_rows(scan_licenses(docs_df).select("n_words", "notices.word"), [(3, [1])])


def test_handles_empty_corpus_and_rejects_overly_permissive_notice(spark):
    assert scan_licenses(create_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError):
        scan_licenses(create_documents_df(spark, []), [Notice("mit", "mit", 2)])
