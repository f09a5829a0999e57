import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    mutate_text,
    collect_sorted,
    generate_text,
    read_sorted_rows,
)
from wickwork.llm.queries import substring_dedup
from wickwork.llm.substrings import remove_repeated_passages


def expected_remaining_words(texts: list[str | None], width: int) -> list[list[str]]:
    tokenized_texts = [brute_force.split_words(text) for text in texts]
    repeated_positions = brute_force.find_repeated_positions(tokenized_texts, width)
    return [
        [word for index, word in enumerate(words) if index not in positions]
        for words, positions in zip(tokenized_texts, repeated_positions)
    ]


@pytest.mark.parametrize(
    ("width", "sizes"),
    [
        (35, {}),
        (35, {"shard_words": 400, "crowded_anchor": 5}),
        (9, {"crowded_anchor": 90}),
        (1, {}),
    ],
)
def test_removes_exactly_the_repeated_windows(spark, width, sizes):
    rng = random.Random(0)
    passage = generate_text(1, 35)
    texts = [
        *EDGE_CASE_TEXTS,
        *(mutate_text(generate_text(2, 150), 3, seed) for seed in range(30)),
        *(" ".join(rng.choices("aab", k=60)) for _ in range(10)),
        f"{generate_text(3, 20_000)} {passage} end",
        f"start {passage}",
        passage.upper(),
        f"{generate_text(4, 34)} left",
        f"{generate_text(4, 34)} right",
        f"{generate_text(5, 40)} between {generate_text(5, 40)}",
        "same " * 35,
        "more " * 36,
        f"{generate_text(6, 7)} " * 6,
    ]
    cleaned_rows = collect_sorted(
        remove_repeated_passages(create_documents_df(spark, texts), width, **sizes)
    )
    assert [
        brute_force.split_words(row["clean_text"]) for row in cleaned_rows
    ] == expected_remaining_words(texts, width)
    assert all(
        row["n_removed"] == sum(span["end"] - span["start"] for span in row["spans"])
        for row in cleaned_rows
    )


def test_preserves_whitespace_in_remaining_text(spark):
    cleaned_rows = collect_sorted(
        remove_repeated_passages(
            create_documents_df(spark, ["x\ta b\nc y\n\nz", "a  b c", None]), 3
        )
    )
    assert [row["clean_text"] for row in cleaned_rows] == ["x\ty\n\nz", "", None]
    assert cleaned_rows[0]["spans"] == [{"start": 1, "end": 4}]


def test_query_matches_brute_force_on_sample_data(spark, sample_folder):
    texts = [row["text"] for row in read_sorted_rows(sample_folder, "documents")]
    word_counts = [len(brute_force.split_words(text)) for text in texts]
    expected = [
        (n, n - len(remaining_words), brute_force.sha256(" ".join(remaining_words)))
        for n, remaining_words in zip(word_counts, expected_remaining_words(texts, 35))
    ]
    assert [
        tuple(row.values())[1:]
        for row in collect_sorted(substring_dedup(spark, sample_folder))
    ] == expected


def test_query_hashes_match_brute_force_on_edge_case_texts(spark, tmp_path):
    create_documents_df(spark, EDGE_CASE_TEXTS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        brute_force.sha256(" ".join(remaining_words))
        for remaining_words in expected_remaining_words(EDGE_CASE_TEXTS, 35)
    ]
    assert [
        row["kept_sha256"]
        for row in collect_sorted(substring_dedup(spark, str(tmp_path)))
    ] == expected
