import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    collect_sorted,
    generate_text,
    read_sorted_rows,
)
from wickwork.llm import decontamination, tables
from wickwork.llm.decontamination import find_contamination
from wickwork.llm.queries import benchmark_contamination

ITEM_WORDS = generate_text(1, 30).split()
BENCHMARK_ITEMS = [
    (10, " ".join(ITEM_WORDS)),
    (9, " ".join(ITEM_WORDS[5:20])),
    (9, "École, ß!"),
    (None, "tock tick"),
    (3, "again " * 20),
    (3, "again " * 20),
    (4, "ONE"),
    (5, None),
    (6, "?!"),
]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 200}])
def test_hits_and_items_are_independent_of_shard_and_block_size(spark, sizes):
    texts = [
        *EDGE_CASE_TEXTS,
        "-".join(ITEM_WORDS).upper(),
        " ".join(ITEM_WORDS[:12]),
        " ".join(ITEM_WORDS[12:24]),
        "(École) ß",
        f"{generate_text(2, 30_000)} {' '.join(ITEM_WORDS[:13])} {generate_text(3, 9)} {' '.join(ITEM_WORDS[6:])}",
    ]
    results = collect_sorted(
        find_contamination(
            create_documents_df(spark, texts),
            create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS),
            **sizes,
        )
    )
    assert [
        (row["n_words"], row["n_hit"], row["items"]) for row in results
    ] == brute_force.contamination(texts, BENCHMARK_ITEMS)
    assert results[-1]["items"] == ["10", "9"]


def test_additional_blocks_persist_only_hits_and_do_not_merge_duplicate_ids(
    spark, monkeypatch
):
    writes, original_save = [], tables.save

    def save_spy(*args):
        saved_df = original_save(*args)
        writes.append((saved_df.columns, saved_df.count()))
        return saved_df

    benchmark_df = create_df(
        spark, BENCHMARK_SCHEMA, [(1, "b c"), (2, "c d"), (3, "g")]
    )
    docs_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(None, "b c d"), (1, "g"), (1, "g"), (1, "c d"), (1, None)],
    )
    results = find_contamination(docs_df, benchmark_df, block_bytes=1).collect()
    assert sorted((row.n_hit, *row["items"]) for row in results) == [
        (0,),
        (1, "3"),
        (1, "3"),
        (2, "2"),
        (3, "1", "2"),
    ]

    for module in (decontamination, tables):
        monkeypatch.setattr(module, "save", save_spy)
    corpus_df = create_documents_df(
        spark, ["a b c d e f g", *(generate_text(seed, 20) for seed in range(50))]
    )
    assert (
        collect_sorted(find_contamination(corpus_df, benchmark_df, block_bytes=1))[0][
            "clean_text"
        ]
        == "a e f "
    )
    assert writes and all(
        columns == ["key", "spans", "items"] and row_count <= 1
        for columns, row_count in writes
    )


def test_overlapping_phrases_are_merged_and_removed(spark):
    benchmark_df = create_df(
        spark, BENCHMARK_SCHEMA, [(1, "b c"), (2, "c d"), (3, "g")]
    )
    (row,) = collect_sorted(
        find_contamination(
            create_documents_df(spark, ["A B, c d E\nf g."]), benchmark_df
        )
    )
    assert row["spans"] == [{"start": 1, "end": 4}, {"start": 6, "end": 7}]
    assert row["clean_text"] == "A E\nf ."


def test_contamination_threshold_is_five_percent_of_words(spark):
    texts = [
        " ".join(ITEM_WORDS[:13] + ["filler"] * n_fillers) for n_fillers in (247, 248)
    ]
    results = collect_sorted(
        find_contamination(
            create_documents_df(spark, [*texts, ""]),
            create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS),
        )
    )
    assert [row["contaminated"] for row in results] == [True, False, False]


def test_empty_benchmark_leaves_text_unchanged(spark):
    results = collect_sorted(
        find_contamination(
            create_documents_df(spark, EDGE_CASE_TEXTS),
            create_df(spark, BENCHMARK_SCHEMA, []),
        )
    )
    assert [(row["clean_text"], row["n_hit"]) for row in results] == [
        (text, 0) for text in EDGE_CASE_TEXTS
    ]


def test_query_matches_brute_force_on_sample_data(spark, sample_folder):
    items = [
        (item["item_id"], item["text"])
        for item in read_sorted_rows(sample_folder, "benchmark")
    ]
    reference = brute_force.contamination(
        [row["text"] for row in read_sorted_rows(sample_folder, "documents")], items
    )
    expected = [
        (
            n_words,
            n_hit,
            len(ids),
            brute_force.sha256(",".join(ids)),
            0 < n_words <= 20 * n_hit,
        )
        for n_words, n_hit, ids in reference
    ]
    assert [
        tuple(row.values())[1:]
        for row in collect_sorted(benchmark_contamination(spark, sample_folder))
    ] == expected
    assert any(row[-1] for row in expected)
