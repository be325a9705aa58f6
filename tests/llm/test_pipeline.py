import corpus_pipeline
from tests.llm.corpora import (
    create_corpus_df,
    get_reference_token_ids,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.test_toxicity import generate_toxic_text

BENCHMARK_ITEM = generate_text(1, 30, "qu iz ex am")


def write_tables(spark, data_dir, rows, labels):
    create_corpus_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").coalesce(1).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.coalesce(1).write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_drops_expected_rows_and_clean_rows_are_packed(
    spark, tmp_path, encoding
):
    clean_rows = [(i, generate_text(i, 80)) for i in range(200)]
    toxic_rows = [(i, generate_toxic_text(i)) for i in range(200, 260)]
    rows_to_drop = [
        (300, generate_text(3, 80).replace(" ", "\n")),
        (301, generate_text(4, 80) + " more"),
        (302, f"{generate_text(999, 80)} {BENCHMARK_ITEM}"),
    ]
    labels = [*((i, 0) for i, _ in clean_rows), *((i, 1) for i, _ in toxic_rows)]
    write_tables(
        spark,
        tmp_path,
        [*clean_rows, *toxic_rows, *rows_to_drop, *make_edge_case_documents()],
        labels,
    )

    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    dropped_ids_by_stage = {}
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        filtered_df = spark.read.parquet(f"{tmp_path}/{name}")
        input_rows, output_rows = set(docs_df.collect()), set(filtered_df.collect())
        assert filtered_df.dtypes == docs_df.dtypes and output_rows <= input_rows
        docs_df, dropped_ids_by_stage[name] = filtered_df, {
            row.doc_id for row in input_rows - output_rows
        }
    assert dropped_ids_by_stage == {
        "toxicity": set(range(200, 260)),
        "exact_dedup": {300, 9001},
        "jaccard_join": {301, 9002},
        "decontamination": {302},
    }

    doc_ids, texts = zip(*docs_df.select("doc_id", "text").collect())
    token_counts_df = (
        packing_stage(spark, docs_df, str(tmp_path)).groupBy("doc_id").sum("length")
    )
    assert len(doc_ids) == len(set(doc_ids))
    assert dict(token_counts_df.collect()) == dict(
        zip(doc_ids, map(len, get_reference_token_ids(encoding, texts)))
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
