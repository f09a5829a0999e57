from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    create_df,
    collect_sorted,
    generate_text,
    table,
)
from wickwork.llm.tables import save
from wickwork.runtime import scratch_root

BENCHMARK_QUESTION = generate_text(99, 20, per_line=20)
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture
def folder(tmp_path) -> str:
    pq.write_table(
        table(BENCHMARK_SCHEMA, [(1, BENCHMARK_QUESTION)]),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_drops_or_cleans_expected_documents(spark, folder):
    clean_texts = [generate_text(seed, 120) for seed in range(10)]
    dirty_texts = {
        10: "too short",
        11: generate_text(11, 120).replace(" ", " ### "),
        12: clean_texts[0],
        13: f"{generate_text(13, 120)}\n{generate_text(1, 48)}",
        14: generate_text(2, 118, per_line=7),
        15: f"{generate_text(15, 120)}\n{BENCHMARK_QUESTION}",
        16: f"{BENCHMARK_QUESTION} {generate_text(16, 600)}",
    }
    expected = dict(enumerate(clean_texts)) | dirty_texts
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in expected.items()]
    stage_changes = [
        ([10, 11], {}),
        ([12], {13: generate_text(13, 120)}),
        ([14], {}),
        ([15], {16: generate_text(16, 600)}),
    ]

    docs_df = create_df(spark, DOCUMENTS_SCHEMA, rows)
    for stage, (dropped_ids, updated_texts) in zip(STAGES.values(), stage_changes):
        docs_df = save(stage(spark, docs_df, folder))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        } | updated_texts
        assert docs_df.dtypes == create_df(spark, DOCUMENTS_SCHEMA, []).dtypes
        assert {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()} == {
            doc_id: (text, len(text)) for doc_id, text in expected.items()
        }

    pq.write_table(table(DOCUMENTS_SCHEMA, rows), f"{folder}/documents.parquet")
    scratch_dir = Path(scratch_root(spark))
    existing_paths = set(scratch_dir.iterdir())
    output_rows = collect_sorted(corpus_pipeline.run(spark, folder))
    assert len(set(scratch_dir.iterdir()) - existing_paths) == 1
    assert {
        row["doc_id"]: row["text"] for row in output_rows if row["epoch"] == 1
    } == expected
    assert sum(
        len(brute_force.split_words(row["text"])) for row in output_rows
    ) == 1.5 * (11 * 120 + 600)


@pytest.mark.parametrize(("name", "kept"), list(zip(STAGES, [3, 4, 4, 5, 5])))
def test_stages_handle_edge_case_input_and_preserve_extra_columns(
    spark, folder, name, kept
):
    assert (
        STAGES[name](spark, create_df(spark, DOCUMENTS_SCHEMA, []), folder).collect()
        == []
    )
    rows = [
        (None,),
        (1, "", "en", "web"),
        (None, generate_text(1, 30_000), None, None),
        *[(2, generate_text(2, 60), "en", "web")] * 2,
    ]
    extra_columns = [
        "kept",
        "key",
        "row",
        "others",
        "clean_text",
        "size",
        "copies",
        "is_representative",
        "with.dot",
    ]
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, rows).select(
        "*", *(F.lit("mine").alias(column) for column in extra_columns)
    )
    result = STAGES[name](spark, docs_df, folder).toArrow()
    assert result.column_names[: len(docs_df.columns)] == docs_df.columns
    assert (
        result.select(extra_columns).to_pylist()
        == [dict.fromkeys(extra_columns, "mine")] * kept
    )
