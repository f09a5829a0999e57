import random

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
from wickwork.llm.lines import remove_repeated_lines
from wickwork.llm.queries import line_dedup


@pytest.mark.parametrize(("min_lines", "min_chars"), [(3, 200), (5, 12), (1, 200)])
def test_removes_only_later_occurrences_of_duplicate_runs(spark, min_lines, min_chars):
    rng = random.Random(0)
    lines = ["a", "b", " b\r", "cc", "dddd", "eeeeeee", "f", "", " ", "long " * 50]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(lines, k=rng.randint(1, 15))) for _ in range(60)),
    ]
    texts += [generate_text(1, 20_000, per_line=2)] * 2
    results = collect_sorted(
        remove_repeated_lines(create_documents_df(spark, texts), min_lines, min_chars)
    )
    assert [row["clean_text"] for row in results] == brute_force.without_repeated_lines(
        texts, min_lines, min_chars
    )


def test_match_covers_entire_duplicate_run(spark):
    texts = ["a\nb\nc\nd\ne\nf", "x\n\nb\nc\n\nd\ne\nf\ny\na\nb"]
    first, second = collect_sorted(
        remove_repeated_lines(create_documents_df(spark, texts))
    )
    assert (first["clean_text"], first["runs"]) == (texts[0], [])
    assert (second["clean_text"], second["runs"]) == (
        "x\n\ny\na\nb",
        [{"start": 2, "end": 8}],
    )
    assert (second["n_lines"], second["n_removed_lines"]) == (11, 6)


def test_keeps_one_copy_of_passage_repeated_in_thousands_of_documents(spark):
    results = collect_sorted(
        remove_repeated_lines(
            create_documents_df(
                spark, [f"{n}\nhome\nabout\nlegal" for n in range(3_000)]
            )
        )
    )
    assert [row["clean_text"] for row in results] == [
        "0\nhome\nabout\nlegal",
        *map(str, range(1, 3_000)),
    ]


def test_breaks_ties_between_duplicate_rows_and_orders_null_ids_last(spark):
    docs_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(None, "a\nb\nc"), (4, "a\nb\nc"), (4, "a\nb\nc")]
    )
    assert [
        row.doc_id for row in remove_repeated_lines(docs_df).collect() if row.clean_text
    ] == [4]


def test_query_matches_brute_force_on_sample_data(spark, sample_folder):
    expected = brute_force.without_repeated_lines(
        [row["text"] for row in read_sorted_rows(sample_folder, "documents")]
    )
    assert [
        row["text"] for row in collect_sorted(line_dedup(spark, sample_folder))
    ] == expected
