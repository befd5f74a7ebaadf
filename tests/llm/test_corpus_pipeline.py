"""End-to-end pipeline tests on a corpus with one targeted case per stage. The credential is fake."""

import corpus_pipeline
from tests.llm.corpora import (
    edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, to_normalized_tuples
from tillhouse.sources.scratch import stored

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, output_dir, documents=(), labels=(), benchmark_items=()) -> str:
    docs_with_length = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in documents
    ]
    rows = [
        (doc_id, text, None, "web" if n_chars and n_chars % 5 else None, n_chars)
        for doc_id, text, n_chars in docs_with_length
    ]
    with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows)).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    table(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    clean_rows = [(1000 + i, generate_text(1000 + i, 30 + 5 * i)) for i in range(60)]
    low_quality_rows = [
        (2000 + i, generate_text(2000 + i, 30 + 5 * i).replace(" ", "$$$ "))
        for i in range(40)
    ]
    contaminated_text = f"{generate_text(11, 50)} {generate_text(12, 20)}"
    secret_text = f"{generate_text(13, 300)} password=madeup1234 end"
    high_quality_rows = [
        *edge_case_documents(),
        *clean_rows,
        (3000, contaminated_text),
        (3001, secret_text),
    ]
    labels = [(doc_id, 1) for doc_id, _ in high_quality_rows] + [
        (doc_id, 0) for doc_id, _ in low_quality_rows[::2]
    ]
    sf_dir = write_tables(
        spark,
        tmp_path,
        high_quality_rows + low_quality_rows,
        labels,
        [(1, generate_text(12, 20)), (2, None)],
    )

    docs_df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    stage_outputs = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        result_df = stored(stage(spark, docs_df, sf_dir), name)
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        stage_outputs.append(to_normalized_tuples(docs_df.select("doc_id", "text")))
    classified, deduplicated, decontaminated, scanned = map(set, stage_outputs)

    assert classified == set(high_quality_rows)
    assert {doc_id for doc_id, _ in classified - deduplicated} >= {2, 3, 8, 14, None}
    assert deduplicated >= set(clean_rows) and len(stage_outputs[1]) == len(
        deduplicated
    )
    assert deduplicated - decontaminated == {(3000, contaminated_text)}
    assert scanned ^ decontaminated == {
        (3001, secret_text),
        (3001, f"{generate_text(13, 300)} [REDACTED] end"),
    }
    assert docs_df.where("n_chars != length(text)").isEmpty()

    mixed_rows = corpus_pipeline.PIPELINE_STAGES[-1][1](
        spark, docs_df, sf_dir
    ).collect()
    assert [row.position for row in mixed_rows] == list(range(len(mixed_rows)))
    assert {(row.doc_id, row.text) for row in mixed_rows} == scanned


def test_empty_input(spark, tmp_path):
    assert_rows_equal(corpus_pipeline.run(spark, write_tables(spark, tmp_path)), [])
