from collections import Counter
from fractions import Fraction

import pytest

from cubewright.llm.jaccard_join import (
    SegmentScheme,
    drop_near_duplicates,
    find_near_duplicates,
)
from cubewright.llm.queries import near_duplicate_components
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows,
    create_documents_df,
    apply_random_edits,
    generate_sentence,
)
from tests.support import data_folder


def brute_force_jaccard_clusters(rows, threshold_pct=80, width=5):
    distinct_rows = corpus.sort_distinct_documents(rows)
    tokenized_docs = [
        corpus.spaced_words(corpus.lower(text)) for _, text in distinct_rows
    ]
    shingle_sets = [
        set(corpus.ngrams(words, min(width, len(words)))) if words else set()
        for words in tokenized_docs
    ]
    component_by_row = dict(
        zip(
            distinct_rows, corpus.find_connected_components(shingle_sets, threshold_pct)
        )
    )
    component_sizes = Counter(component_by_row[row] for row in rows)
    return [
        (
            row[0],
            len(shingle_sets[distinct_rows.index(row)]),
            distinct_rows[component_by_row[row]][0],
            component_sizes[component_by_row[row]],
        )
        for row in rows
    ]


def generate_near_duplicates():
    """Generate texts of varying length with variants above and below the similarity threshold."""
    texts = []
    for seed, size in enumerate((6, 9, 12, 19, 20, 35, 36, 66, 70, 130, 140, 255, 520)):
        base_text = generate_sentence(seed, size)
        texts += [
            apply_random_edits(base_text, variant, variant * (size // 40 + 1) // 4)
            for variant in range(10)
        ]
        texts += [
            " ".join(base_text.split()[: size * prefix_pct // 100])
            for prefix_pct in (66, 81, 85)
        ]
    return list(enumerate(texts))


@pytest.mark.parametrize("percent, width", [(80, 5), (55, 2)])
def test_components_match_brute_force(spark, as_if_large, percent, width):
    rows = generate_near_duplicates() + EDGE_CASE_ROWS
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), percent / 100, width
    )
    assert_rows(result_df, brute_force_jaccard_clusters(rows, percent, width))


def test_deduplicates_large_cluster_and_pairs_at_threshold(spark):
    variant_rows = [
        (n, apply_random_edits(generate_sentence(1, 120), n, n % 5)) for n in range(300)
    ]
    boundary_rows = [
        (1000, "a b c d e f g h"),
        (1001, "A b c d e f g h i"),
        (1002, "b c d e f g h z"),
    ]
    docs_df = create_documents_df(
        spark, variant_rows + boundary_rows + boundary_rows + EDGE_CASE_ROWS[:3]
    )
    deduped_df = drop_near_duplicates(docs_df)
    canonical_ids = {
        component for _, _, component, _ in brute_force_jaccard_clusters(variant_rows)
    }
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id"),
        [(doc_id,) for doc_id in (*canonical_ids, 1000, 1002, 9001, 9002, 9003)],
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 3), Fraction(1)])
def test_similar_sizes_share_band_with_enough_segments(threshold):
    scheme = SegmentScheme(threshold)
    for small_size in range(1, 300):
        for large_size in range(small_size, int(small_size / threshold) + 1):
            band = small_size.bit_length()
            max_symmetric_diff = (
                (small_size + large_size) * (1 - threshold) / (1 + threshold)
            )
            for size in (small_size, large_size):
                assert band in scheme.bands(size)
                assert (
                    max_symmetric_diff
                    < scheme.needed(size, band)
                    <= scheme.segments(band)
                )


def test_sample_corpus_matches_brute_force(spark):
    result_df = near_duplicate_components(spark, data_folder("sf0.01"))
    assert_rows(result_df, brute_force_jaccard_clusters(corpus.load_sample_rows()))


def test_empty_corpus_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).count() == 0
