from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from cubewright.llm.language_id import FEATURE_BITS, TrainingConfig, fit_language_model
from cubewright.llm.queries import predicted_languages, read_table, toxicity_scores
from cubewright.llm.toxicity import fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows,
    create_documents_df,
    generate_sentence,
    load_sample_rows,
)
from tests.support import data_folder, written_plans

# Synthetic insults and languages for the tests.
INSULTS = ("Snarg", "snargish", "“blorpface”", "gruntle,you")
LANGUAGES = {"aa": "ka ki ku ta ti", "bb": "ka ki ко та ро", "cc": "ta ti é ou"}


def test_detects_toxic_documents_in_unlabelled_data(spark):
    rows = [
        (n, f"{generate_sentence(n, 40)} {INSULTS[n % 4] * (n % 5 == 0)}")
        for n in range(600)
    ]
    positives = create_documents_df(spark, rows[:300:5] + EDGE_CASE_ROWS[:2])
    model = fit_toxicity(
        positives, create_documents_df(spark, rows + EDGE_CASE_ROWS), prior=0.2
    )
    scores = model.score(
        create_documents_df(spark, rows[300:] + EDGE_CASE_ROWS)
    ).collect()
    assert len(scores) == 300 + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert {row.doc_id for row in scores if row.score >= 0.3} == set(range(300, 600, 5))


def test_toxicity_score_defaults_to_prior_without_positive_examples(spark):
    empty_df = create_documents_df(spark, [])
    edge_case_df = create_documents_df(spark, EDGE_CASE_ROWS)
    model = fit_toxicity(empty_df, edge_case_df, prior=0.1)
    assert [row.score for row in model.score(edge_case_df).collect()] == pytest.approx(
        [0.1] * len(EDGE_CASE_ROWS)
    )
    assert model.score(empty_df).count() == 0
    blank_df = create_documents_df(spark, EDGE_CASE_ROWS[:3])
    assert fit_toxicity(blank_df, blank_df, prior=0.1).score(
        edge_case_df
    ).count() == len(EDGE_CASE_ROWS)


def test_fit_toxicity_limits_batch_size_for_long_texts(spark):
    def enforce_batch_size_limit(batches):
        for batch in batches:
            if batch.nbytes > 10_000_000:
                raise MemoryError(f"{batch.nbytes} bytes of text at once")
            yield batch

    long_texts = spark.range(0, 240, 1, 1).selectExpr(
        "id AS doc_id", "repeat('a', 100000) AS text"
    )
    unlabelled = long_texts.mapInArrow(
        enforce_batch_size_limit, "doc_id long, text string"
    )
    positives = create_documents_df(spark, [(n, INSULTS[0]) for n in range(20)])
    assert "sna" in fit_toxicity(positives, unlabelled, prior=0.1).stems.to_pylist()


def test_toxicity_training_writes_no_scratch_files_and_leaves_nothing_cached(
    spark, tmp_path
):
    rows = [
        (n, f"{generate_sentence(n, 40)} {INSULTS[0] * (n % 5 == 0)}")
        for n in range(300)
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.range(200).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    cached_before = set(spark._jsc.getPersistentRDDs())
    with written_plans() as plans:
        scores = toxicity_scores(spark, str(tmp_path))
    assert not plans and set(spark._jsc.getPersistentRDDs()) <= cached_before
    assert_rows(
        scores.where("predicted = 1").select("doc_id"), [(n,) for n in range(0, 300, 5)]
    )


def test_held_out_labels_do_not_leak_into_toxicity_scores(spark, tmp_path):
    folder = data_folder("sf0.1")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    read_table(spark, folder).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels = read_table(spark, folder, "labels").withColumn("toxic", flipped_label)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    true_labels = dict(load_sample_rows("labels", "doc_id", "toxic", size="sf0.1"))
    scores = toxicity_scores(spark, str(tmp_path)).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in scores)
    confusion_matrix = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in scores if row.held_out
    )
    assert confusion_matrix[1, 1] >= 10 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    ), confusion_matrix


def test_language_model_is_sparse_and_texts_without_letters_are_undetermined(spark):
    lang_codes = list(LANGUAGES)
    rows = [
        (n, generate_sentence(n, 3 + n % 20, LANGUAGES[lang_codes[n % 3]].split()))
        for n in range(900)
    ]
    labelled = create_documents_df(spark, rows[:600] + EDGE_CASE_ROWS).withColumn(
        "lang",
        F.when(
            F.col("doc_id").between(0, 9002), F.lit(lang_codes)[F.col("doc_id") % 3]
        ),
    )
    model = fit_language_model(labelled, training=TrainingConfig(max_examples=450))
    assert 0 < (model.weights != 0).sum() < model.weights.size < 2**FEATURE_BITS
    predictions = model.predict(create_documents_df(spark, rows[600:])).collect()
    accuracy = sum(
        row.lang_pred == lang_codes[row.doc_id % 3] for row in predictions
    ) / len(predictions)
    assert accuracy >= 0.98
    assert sum(row.score for row in predictions) / len(predictions) == pytest.approx(
        accuracy, abs=0.04
    )
    edge_case_predictions = model.predict(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 😀")])
    )
    assert (
        edge_case_predictions.where(F.col("score").between(0, 1)).count()
        == len(EDGE_CASE_ROWS) + 1
    )
    undetermined = edge_case_predictions.where("lang_pred = 'und'").select("doc_id")
    assert_rows(undetermined, [(9001,), (9002,), (9003,), (None,), (1,)])


def test_language_is_undetermined_without_training_labels(spark):
    empty_df = create_documents_df(spark, []).withColumn("lang", F.lit("aa"))
    model = fit_language_model(empty_df)
    assert_rows(
        model.predict(create_documents_df(spark, [(1, "text")])), [(1, "und", 0.0)]
    )
    assert model.predict(empty_df).count() == 0


def test_language_accuracy_on_held_out_documents(spark):
    true_labels = dict(load_sample_rows("documents", "doc_id", "lang"))
    held_out = (
        predicted_languages(spark, data_folder("sf0.01")).where("held_out").collect()
    )
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in true_labels if crc32(b"%d" % doc_id) % 5 == 0
    }
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) >= 0.97 * len(held_out)
