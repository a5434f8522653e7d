import textwrap

from pyspark.sql import functions as F

import corpus_pipeline
from cubewright.scratch import materialise
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_sentence


def write_pipeline_inputs(spark, folder, document_rows, benchmark_rows):
    create_documents_df(spark, document_rows).write.parquet(
        f"{folder}/documents.parquet"
    )
    benchmark_df = create_documents_df(spark, benchmark_rows).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def ids(docs_df):
    return sorted((row.doc_id for row in docs_df.select("doc_id").collect()), key=str)


def test_each_stage_drops_expected_documents_and_handles_edge_cases(spark, tmp_path):
    boilerplate = "Subscribe to our newsletter today."
    article = generate_sentence(1, 120)
    rows = [
        (1, f"{boilerplate}\n{article}"),
        (2, f"{boilerplate}\n{generate_sentence(2, 80)}"),
        (3, generate_sentence(3, 80).upper().replace(" ", "!!# ")),
        (4, article),
        (5, textwrap.fill(article)),
        (6, f"{generate_sentence(6, 80)} {generate_sentence(60, 15)}"),
    ]
    folder = write_pipeline_inputs(
        spark, tmp_path, [], [(1, generate_sentence(60, 15))]
    )
    blank_docs_df = create_documents_df(spark, [(None, None), (None, None), (9, "")])
    docs_df = create_documents_df(spark, rows + EDGE_CASE_ROWS[7:12])
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = docs_df.drop("n_chars").where("text > ''").union(blank_docs_df)
        docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))
        output_df = materialise(stage(spark, docs_df, folder), "kept")
        assert (
            output_df.dtypes == docs_df.dtypes
            and output_df.where("n_chars <> length(text)").isEmpty()
        )
        removed_ids.append(
            ids(docs_df.select("doc_id").exceptAll(output_df.select("doc_id")))
        )
        docs_df = output_df
    assert removed_ids == [[3, 9, None, None], [4], [5, 9007], [6]]
    assert docs_df.where("doc_id = 2").first().text == generate_sentence(2, 80)
    tokens_df = corpus_pipeline.tokenize(spark, docs_df, folder)
    assert ids(tokens_df) == ids(docs_df) and ids(tokens_df.where("n_tokens = 0")) == [
        9,
        None,
        None,
    ]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    tokens_df = corpus_pipeline.run(
        spark, write_pipeline_inputs(spark, tmp_path, [], [])
    )
    assert (tokens_df.columns[:2], tokens_df.count()) == (["doc_id", "n_tokens"], 0)
