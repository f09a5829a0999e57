import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    mutate_text,
    create_df,
    collect_sorted,
    generate_text,
    read_sorted_rows,
)
from wickwork.llm import near_duplicates
from wickwork.llm.near_duplicates import find_near_duplicates
from wickwork.llm.queries import near_duplicate_classes


def collect_clusters(df) -> list[tuple]:
    columns = [
        name for name in ("n_shingles", "component_id", "n_links") if name in df.columns
    ]
    return [tuple(row[name] for name in columns) for row in collect_sorted(df)]


@pytest.mark.parametrize(
    ("count_links", "block_shingles"), [(True, 250_000), (True, 700), (False, 700)]
)
def test_clusters_match_brute_force(spark, count_links, block_shingles):
    chain_words = generate_text(1, 400).split()
    long_text = generate_text(2, 20_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            mutate_text(generate_text(3, 100), 1 + seed % 5, seed, variants=1)
            for seed in range(150)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(
            f"{generate_text(4, 60)} {generate_text(100 + seed, 5 + seed % 12)}"
            for seed in range(40)
        ),
        *[generate_text(5, 30)] * 100,
        long_text,
        mutate_text(long_text, 300, 0),
        mutate_text(long_text, 2_000, 1),
    ]
    random.Random(0).shuffle(texts)
    result_df = find_near_duplicates(
        create_documents_df(spark, texts),
        count_links=count_links,
        block_shingles=block_shingles,
    )
    assert collect_clusters(result_df) == [
        row[: 2 + count_links] for row in brute_force.near_duplicates(texts)
    ]


@pytest.mark.parametrize(("width", "percent"), [(1, 70), (2, 30), (1, 100)])
@pytest.mark.parametrize("count_links", [True, False])
def test_overlapping_sets_match_brute_force_at_custom_thresholds(
    spark, monkeypatch, width, percent, count_links
):
    monkeypatch.setattr(near_duplicates, "_LINKS_PER_TASK", 20)
    rng = random.Random(width)
    texts = [
        " ".join(rng.choices("abcdefghijklmn", k=rng.randint(1, 9))) for _ in range(150)
    ]
    result_df = find_near_duplicates(
        create_documents_df(spark, texts),
        width,
        percent,
        count_links,
        block_shingles=40,
    )
    assert collect_clusters(result_df) == [
        row[: 2 + count_links]
        for row in brute_force.near_duplicates(texts, width, percent)
    ]


@pytest.fixture
def compared(spark, monkeypatch):
    """Return an accumulator counting the shingle sets passed to `count_block`, including repeats."""
    set_count = spark.sparkContext.accumulator(0)
    count_block = near_duplicates.count_block

    def count_block_spy(block, percent):
        set_count.add(len(block))
        return count_block(block, percent)

    monkeypatch.setattr(near_duplicates, "count_block", count_block_spy)
    return set_count


def test_template_variants_are_collapsed_before_comparison(spark, compared):
    prefix = generate_text(1, 20)
    suffix = generate_text(2, 20)
    texts = [
        f"{prefix} {suffix}",
        *(f"{prefix} number{number} {suffix}" for number in range(3_000)),
    ]
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), block_shingles=4_000
    )
    assert collect_clusters(result_df) == [(36, 0, 3_000), *[(37, 0, 3_000)] * 3_000]
    assert 0 < compared.value < 10


def test_dissimilar_variants_link_only_through_their_template(spark):
    texts = [
        *(
            f"{generate_text(1, 84)} {generate_text(10 + seed, 20)}"
            for seed in range(5)
        ),
        generate_text(1, 84),
    ]
    assert collect_clusters(
        find_near_duplicates(create_documents_df(spark, texts))
    ) == [*[(100, 0, 1)] * 5, (80, 0, 5)]


def test_dense_cluster_is_compared_only_with_non_members(spark, compared):
    base_text = generate_text(1, 200)
    texts = [
        *(mutate_text(base_text, 2, seed, 10**9) for seed in range(600)),
        *(mutate_text(base_text, 5, -seed) for seed in range(1, 6)),
    ]
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), block_shingles=2_000
    )
    assert collect_clusters(result_df) == brute_force.near_duplicates(texts)
    assert 0 < compared.value < 3 * len(texts)


def test_default_similarity_threshold_is_inclusive(spark):
    first = generate_text(1, 104).split()
    second = generate_text(2, 104).split()
    texts = [" ".join(words) for words in (first, first[:79], second, second[:78])]
    assert collect_clusters(
        find_near_duplicates(create_documents_df(spark, texts))
    ) == [(100, 0, 1), (75, 0, 1), (100, 2, 0), (74, 3, 0)]


def test_selects_one_representative_per_cluster_with_null_ids_last(spark):
    rows = [(None, "a b"), (7, "a b"), (7, "a b"), (7, "c d"), (-2, "C D"), (None, "e")]
    result_rows = find_near_duplicates(
        create_df(spark, DOCUMENTS_SCHEMA, rows)
    ).collect()
    assert {(row.text.lower(), row.component_id) for row in result_rows} == {
        ("a b", 7),
        ("c d", -2),
        ("e", None),
    }
    representatives = sorted(
        (row.text, row.doc_id) for row in result_rows if row.is_representative
    )
    assert representatives == [("C D", -2), ("a b", 7), ("e", None)]


def test_query_matches_brute_force_on_sample_data(spark, sample_folder):
    rows = read_sorted_rows(sample_folder, "documents")
    expected = brute_force.near_duplicates([row["text"] for row in rows])
    actual = collect_clusters(near_duplicate_classes(spark, sample_folder))
    assert actual == [
        (n_shingles, rows[first_index]["doc_id"], n_links)
        for n_shingles, first_index, n_links in expected
    ]
