"""End-to-end tests for the corpus pipeline. The toxic term and the benchmark are synthetic."""

import corpus_pipeline
from burbuja.llm.documents import create_local_dataframe
from tests.helpers import stopped_at
from tests.llm.samples import collect_by_id, documents, make_text


def write_tables(spark, data_dir, rows, labels, items):
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    tables = {
        "documents": docs_df,
        "labels": create_local_dataframe(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_local_dataframe(
            spark, items, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return docs_df.dtypes


def test_each_stage_drops_expected_documents_and_run_resumes_after_failure(
    spark, tmp_path, out_dir, output
):
    texts = {i: f"{make_text(i, 30)} {'vexil vexil' * (i % 2)}" for i in range(80)}
    lines = "\n".join(make_text(seed, 20) for seed in (200, 201, 202))
    texts |= {100: lines, 101: lines, 102: f"{lines}\nleft over", 103: None, 104: ""}
    texts |= {
        105: make_text(300, 50_000),
        106: make_text(300, 49_000),
        107: f"see {make_text(400, 25)}",
    }
    rows = [*texts.items(), (0, texts[0]), (None, make_text(500, 30))]
    labels = [(i, i % 2) for i in range(80)]
    items = [(1, make_text(400, 25))]
    input_dtypes = write_tables(spark, tmp_path, rows, labels, items)

    with stopped_at("decontamination"):
        corpus_pipeline.run(spark, str(tmp_path), out_dir)
    result_df = corpus_pipeline.run(spark, str(tmp_path), out_dir)

    expected_ids = {*texts, None}
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [range(1, 80, 2), [101], [106], [107]]
    ):
        table = output.table(name)
        expected_ids = expected_ids.difference(removed_ids)
        rows_by_id = collect_by_id(table.read())
        assert (
            set(rows_by_id) == expected_ids
            and table.read().dtypes == input_dtypes
            and table.version == 1
        )
    assert (rows_by_id[102].text, rows_by_id[102].n_chars, rows_by_id[102].score) == (
        "left over",
        9,
        "own",
    )
    assert (
        result_df.count() == len(expected_ids)
        and collect_by_id(result_df)[102].decoded == "left</w> over</w>"
    )


def test_handles_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
