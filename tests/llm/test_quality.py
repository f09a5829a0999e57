import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    collect_sorted,
    generate_text,
    read_sorted_rows,
)
from wickwork.llm.quality import fit_thresholds, judge_quality, sketch_signals
from wickwork.llm.queries import quality_verdicts


def assert_counts(result_rows: list[dict], texts: list[str | None]) -> None:
    for row, expected in zip(
        result_rows, map(brute_force.quality_counts, texts), strict=True
    ):
        assert {name: row[name] for name in expected} == expected
        assert not (row["kept"] and row["base_failed"])


def with_symbols(seed: int) -> str:
    return generate_text(seed, 100).replace(" ", "$ ", 20)


def test_counts_match_brute_force_on_edge_case_texts(spark):
    repeated_text = f"{generate_text(3, 25)} {generate_text(3, 25)}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n \n \na\r\na\n#*<é>",
        generate_text(1, 49),
        generate_text(1, 50),
        generate_text(2, 30_000),
    ]
    texts += [
        f"{repeated_text} {generate_text(4, 50)}",
        f"{repeated_text} {generate_text(4, 49)}",
    ]
    assert_counts(
        collect_sorted(judge_quality(create_documents_df(spark, texts))), texts
    )


def test_thresholds_apply_per_language_and_source(spark):
    groups = [
        ("en", "news", lambda seed: generate_text(seed, 100)),
        ("en", None, with_symbols),
        (None, "news", with_symbols),
    ]
    rows = [
        (n, make_text(n), lang, source)
        for lang, source, make_text in groups
        for n in range(10, 50)
    ]
    rows += [
        (n, with_symbols(0), lang, source) for n, (lang, source, _) in enumerate(groups)
    ]
    result_rows = collect_sorted(
        judge_quality(create_df(spark, DOCUMENTS_SCHEMA, rows))
    )
    assert [
        (row["doc_id"], row["outliers"]) for row in result_rows if not row["kept"]
    ] == [(0, ["symbols"])]


def test_small_groups_fall_back_to_language_or_corpus_thresholds(spark):
    rows = [(n, generate_text(n, 100), "en", "news") for n in range(200)]
    rows += [(n, with_symbols(n), "sh", "code") for n in range(40)]
    rows += [(1, with_symbols(1), "sh", "rare"), (2, with_symbols(2), "rare", "rare")]
    thresholds = fit_thresholds(
        sketch_signals(create_df(spark, DOCUMENTS_SCHEMA, rows))
    ).collect()
    limits = {(row.lang, row.source): row.limits.symbols.high for row in thresholds}
    assert (
        limits["rare", "rare"]
        == limits["en", "news"]
        < 0.2
        < limits["sh", "code"]
        == limits["sh", "rare"]
    )


def test_merged_sketches_estimate_quartiles_of_combined_documents(spark):
    texts = [generate_text(n, 100) + "x" * 7 * n for n in range(100)]
    first_sketch_df, second_sketch_df = (
        sketch_signals(create_documents_df(spark, batch))
        for batch in (texts[:20], texts[20:])
    )
    (row,) = fit_thresholds(
        first_sketch_df.union(second_sketch_df), spreads=0
    ).collect()
    lengths = sorted(
        brute_force.quality_counts(text)["word_chars"] / 100 for text in texts
    )
    assert tuple(row.limits.word_length) == pytest.approx(
        (lengths[24], lengths[74]), rel=0.005
    )
    assert row.limits.symbols.high == 0


def test_unseen_group_uses_only_base_rule(spark):
    thresholds_df = fit_thresholds(
        sketch_signals(create_documents_df(spark, [generate_text(1, 100)]))
    )
    docs_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, with_symbols(1), "fr", "web"), (2, "short", "fr", "web")],
    )
    assert [
        row["kept"] for row in collect_sorted(judge_quality(docs_df, thresholds_df))
    ] == [True, False]


def test_query_agrees_with_sample_labels(spark, sample_folder):
    result_rows = collect_sorted(quality_verdicts(spark, sample_folder))
    assert_counts(
        result_rows,
        [row["text"] for row in read_sorted_rows(sample_folder, "documents")],
    )
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_sorted_rows(sample_folder, "labels")
    }
    high_quality_kept = [
        row["kept"]
        for row in result_rows
        if labels.get(row["doc_id"]) == 1 and not row["base_failed"]
    ]
    low_quality_kept = [
        row["kept"] for row in result_rows if labels.get(row["doc_id"]) == 0
    ]
    assert sum(high_quality_kept) >= 0.98 * len(high_quality_kept) and sum(
        low_quality_kept
    ) <= 0.05 * len(low_quality_kept)
