import random

from cubewright.llm.line_dedup import dedup_lines, drop_repeated_lines
from cubewright.llm.union_find import union_find
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows,
    create_documents_df,
    apply_random_edits,
    generate_sentence,
)
from tests.support import get_physical_plan


def shingles(line):
    return set(corpus.ngrams(line, min(8, len(line))))


def brute_force_dedup_lines(rows):
    lines_by_row = {
        row: [] if row[1] is None else row[1].split("\n")
        for row in corpus.sort_distinct_documents(rows)
    }
    distinct_lines = list(
        {
            line
            for doc_lines in lines_by_row.values()
            for line in doc_lines
            if corpus.spaced_words(line)
        }
    )
    component_by_line = dict(
        zip(
            distinct_lines,
            corpus.find_connected_components(list(map(shingles, distinct_lines)), 80),
        )
    )
    seen_components, results = set(), {}
    for row, doc_lines in lines_by_row.items():
        retained_lines = []
        for line in doc_lines:
            if (
                line not in component_by_line
                or component_by_line[line] not in seen_components
            ):
                retained_lines.append(line)
                seen_components.add(component_by_line.get(line))
        results[row] = (
            row[0],
            len(doc_lines),
            len(doc_lines) - len(retained_lines),
            row[1] and "\n".join(retained_lines),
        )
    return [results[row] for row in rows]


def test_keeps_first_line_of_each_component(spark, as_if_large):
    rng = random.Random(1)
    line_pool = [
        apply_random_edits(
            generate_sentence(seed % 12, 60), seed, (0, 1, 1, 25)[seed // 12]
        )
        for seed in range(48)
    ]
    line_pool += [
        "",
        "  ",
        "ok",
        "Ok",
        "Read more",
        "-" * 900,
        "-" * 700,
        "ab " * 400,
        "ab " * 300,
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=6))) for doc_id in range(60)
    ] + EDGE_CASE_ROWS
    assert_rows(
        dedup_lines(create_documents_df(spark, rows)), brute_force_dedup_lines(rows)
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rows, similar_ids, dissimilar_ids = [], set(), set()
    for seed in range(900):
        line = generate_sentence(seed, (12, 40, 150)[seed % 3])
        variant = apply_random_edits(line, seed, (1, 3, 12)[seed % 3])
        rows += [(2 * seed, line), (2 * seed + 1, variant)]
        is_similar = corpus.find_connected_components(
            [shingles(line), shingles(variant)], 80
        ) == [0, 0]
        (similar_ids if is_similar else dissimilar_ids).add(2 * seed + 1)
    detected_ids = {
        row.doc_id
        for row in dedup_lines(create_documents_df(spark, rows)).collect()
        if row.n_removed
    }
    assert min(len(similar_ids), len(dissimilar_ids)) > 150
    assert detected_ids <= similar_ids and len(detected_ids) >= 0.97 * len(similar_ids)


def test_drops_documents_with_only_duplicate_lines(spark):
    rows = [
        (1, "Menu\nFirst story"),
        (2, "Menu\n\nFirst story"),
        (3, "Menu\nOther"),
        *EDGE_CASE_ROWS[:3],
    ]
    docs_df = create_documents_df(spark, rows)
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert get_physical_plan(deduped_df).count("split(") == 1
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [rows[0], (3, "Other"), *EDGE_CASE_ROWS[:3]],
    )


def test_empty_corpus_returns_no_rows(spark):
    assert dedup_lines(create_documents_df(spark, [])).count() == 0


def test_union_find_handles_chains_stars_and_self_loops(spark):
    shuffled_nodes = random.Random(2).sample(range(100, 160), 60)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        (500, 500),
    ]
    edges += [(299, leaf) for leaf in range(200, 299)]
    expected = [(node, node // 100 * 100) for node in (*range(1, 41), *range(101, 160))]
    expected += [(node, 200) for node in range(201, 300)]
    assert_rows(union_find(spark.createDataFrame(edges, "a long, b long")), expected)
