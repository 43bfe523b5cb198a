from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from scenebook.llm import queries
from scenebook.sinks import scratch
from tests.llm import corpus
from tests.support import rows, values

FOOTER = corpus.prose(100, 12)
LEAK = corpus.prose(101, 15)


@pytest.fixture
def tables(spark, data):
    corpus.frame(spark, [(1, LEAK)], ("item_id", "text")).write.parquet(
        f"{data}/benchmark.parquet"
    )
    return str(data)


def documents(spark, docs):
    metadata_columns = {
        "lang": lit("en"),
        "source": lit(None).cast("string"),
        "n_chars": length("text").cast("bigint"),
    }
    return corpus.frame(spark, docs).withColumns(metadata_columns)


def test_applies_all_stages_and_reuses_outputs_on_rerun(spark, tables, out):
    clean_texts = {n: corpus.prose(n) for n in range(8)}
    docs = [(n, f"{clean_texts[n]}\n{FOOTER}") for n in range(5)] + [
        (5, f"Home | News | About\n{clean_texts[5]}"),
        (6, clean_texts[6]),
    ]
    docs += [(10, None), (11, "Too short."), (12, " | ".join(clean_texts[7].split()))]
    docs += [
        (6, clean_texts[6]),
        (20, clean_texts[0]),
        (21, f"{clean_texts[6]} An addition."),
        (30, f"{clean_texts[7]} {LEAK.upper()}"),
    ]
    documents(spark, docs).write.parquet(f"{tables}/documents.parquet")

    expected = [
        (n, text, len(text), True)
        for n in range(7)
        for text in [clean_texts[n] + f"\n{FOOTER}" * (n == 4)]
    ]
    assert (
        values(
            corpus_pipeline.run(spark, tables, out),
            "doc_id",
            "text",
            "n_chars",
            "lossless",
        )
        == expected
    )
    assert [
        spark.read.parquet(f"{out}/{name}/*").count()
        for name, _ in corpus_pipeline.STAGES
    ] == [11, 11, 8, 7, 7]
    with patch.object(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    ):
        assert corpus_pipeline.run(spark, tables, out).count() == 7


def test_drop_shared_lines_keeps_one_document_among_near_duplicates(spark, tables):
    shared_text = "\n".join(corpus.prose(seed, 30) for seed in range(10))
    docs = [(n, f"{shared_text}\n{corpus.prose(50 + n, n * 3)}") for n in range(7)]
    deduplicated_df = corpus_pipeline.drop_shared_lines(
        spark, documents(spark, docs), tables
    )
    assert values(deduplicated_df, "doc_id", "text") == docs[-1:]


def test_rerun_picks_up_new_documents_and_benchmark_items_and_cleans_up_scratch_tables(
    spark, tables, tmp_path, out
):
    def append_and_run(table, new_df):
        new_df.write.mode("append").parquet(f"{tables}/{table}.parquet")
        with patch.object(
            scratch, "shared_folder", return_value=str(tmp_path / "shared")
        ):
            return values(corpus_pipeline.run(spark, tables, out), "doc_id")

    assert append_and_run("documents", documents(spark, [(1, corpus.prose(1))])) == [1]
    assert append_and_run("documents", documents(spark, [(2, corpus.prose(2))])) == [
        1,
        2,
    ]
    assert append_and_run(
        "benchmark", corpus.frame(spark, [(2, corpus.prose(1))], ("item_id", "text"))
    ) == [2]
    assert [
        len(list(Path(out, name).iterdir())) for name, _ in corpus_pipeline.STAGES
    ] == [2, 2, 2, 3, 3]
    assert list((tmp_path / "shared").iterdir()) == []


@pytest.mark.parametrize(
    ("stage", "kept"), list(zip(dict(corpus_pipeline.STAGES).values(), [3, 5, 4, 5, 5]))
)
def test_each_stage_handles_edge_case_rows_and_preserves_columns(
    spark, tables, stage, kept
):
    edge_case_rows = [
        (None, corpus.prose(1, 50_000)),
        (1, None),
        (2, ""),
        (3, corpus.prose(2)),
        (3, corpus.prose(2)),
    ]
    docs_df = corpus.with_conflicting_columns(
        documents(spark, edge_case_rows),
        "kept",
        "n_lines",
        "component_id",
        "contaminated",
    )
    result_df = stage(spark, docs_df, tables)
    assert result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
    result_rows = rows(result_df)
    assert len(result_rows) == kept
    assert all(
        (row["doc_id"], row["text"]) in edge_case_rows and row["kept"] == "kept"
        for row in result_rows
    )
    corpus.assert_columns_preserved(result_rows[0])


def test_empty_input_returns_no_rows(spark, tables):
    spark.createDataFrame([], queries.SCHEMAS["documents"]).write.parquet(
        f"{tables}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, tables).collect() == []
