"""Test every operator against empty tables, nulls, duplicate rows and column name collisions."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import wickwork.llm
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
)
from wickwork.llm.decontamination import find_contamination
from wickwork.llm.html_text import extract_text
from wickwork.llm.language_id import LanguageModel, identify_languages
from wickwork.llm.lines import remove_repeated_lines
from wickwork.llm.mixing import mix_sources, assign_cyclic_weights
from wickwork.llm.near_duplicates import find_near_duplicates
from wickwork.llm.quality import judge_quality
from wickwork.llm.queries import URL_RULES
from wickwork.llm.secret_scan import scan_secrets
from wickwork.llm.substrings import remove_repeated_passages
from wickwork.llm.url_filter import filter_urls

OPERATORS = {
    "mixing": lambda df: mix_sources(df, assign_cyclic_weights(df, (5, 2, 1))),
    "near_duplicates": find_near_duplicates,
    "secrets": scan_secrets,
    "lines": remove_repeated_lines,
    "urls": lambda df: filter_urls(
        df, df.sparkSession.createDataFrame(URL_RULES, ["host", "path", "verdict"])
    ),
    "decontamination": lambda df: find_contamination(
        df, create_df(df.sparkSession, BENCHMARK_SCHEMA, [(1, "one")])
    ),
    "html": extract_text,
    "substrings": remove_repeated_passages,
    "languages": lambda df: identify_languages(df, LanguageModel.fit(df)),
    "quality": judge_quality,
}


def create_input_df(spark, rows):
    return create_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {"url": F.col("text"), "html": F.col("text")}
    )


def find_column_names_in_source() -> set[str]:
    source = "".join(
        path.read_text() for path in Path(wickwork.llm.__file__).parent.glob("*.py")
    )
    return {*re.findall(r'"([a-z_]+)"', source), *re.findall(r"\b([a-z_]+)=", source)}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_passthrough_columns(spark, name):
    empty_df = create_input_df(spark, [])
    empty_result_df = OPERATORS[name](empty_df)
    assert empty_result_df.collect() == []
    output_cols = set(empty_result_df.columns).difference(empty_df.columns) | (
        {"text"} if name == "html" else set()
    )

    edge_case_rows = [
        (i % 4, text, "en", None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_case_rows += [
        (None,),
        (None, generate_text(1, 60), None, "web"),
        *[(9, generate_text(2, 60), "fr", "web", 1)] * 2,
    ]
    extra_cols = sorted(
        find_column_names_in_source().difference(empty_df.columns)
        | {"with.dot", "with `tick"}
    )
    input_df = create_input_df(spark, edge_case_rows).select(
        "*", *(F.lit("mine").alias(column.upper()) for column in extra_cols)
    )
    result = OPERATORS[name](input_df).toArrow()

    passthrough_cols = [
        column for column in input_df.columns if column.lower() not in output_cols
    ]
    assert sorted(result.column_names) == sorted([*passthrough_cols, *output_cols])
    before, after = (
        table.select(passthrough_cols).to_pylist()
        for table in (input_df.toArrow(), result)
    )
    assert Counter(map(str, before)) == Counter(map(str, after))


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_invalid_utf8(spark, name):
    # Deliberately corrupt the synthetic texts with an invalid byte, a truncated sequence and an encoded surrogate.
    corrupted_text = F.concat(
        "text", F.lit(b" \xff one \xe2\x82 \xed\xa0\x80").cast("string")
    )
    input_df = create_input_df(
        spark,
        [
            (i, generate_text(i // 2, 60), lang, "web")
            for i, lang in enumerate(["en", "fr"] * 2)
        ],
    )
    result_df = OPERATORS[name](
        input_df.withColumns(dict.fromkeys(["text", "url", "html"], corrupted_text))
    )
    assert len(result_df.select(F.hash(*result_df.columns)).collect()) == 4
