"""Tests for secret scanning. All passwords, tokens and keys in this file are synthetic."""

import random
import string

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted,
    read_sorted_rows,
)
from wickwork.llm.queries import secret_spans
from wickwork.llm.secret_scan import RandomnessModel, scan_secrets

WORDS = "get set user name file path read write table index count total open close stream batch value".split()


def generate_labeled_samples(seed: int, count: int) -> list[tuple[str, bool]]:
    rng = random.Random(seed)
    identifiers = [
        "".join(map(str.title, rng.choices(WORDS, k=5))) for _ in range(count)
    ]
    identifiers += ["_".join(rng.choices(WORDS, k=5)) for _ in range(count)]
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=24))
        for _ in range(2 * count)
    ]
    return [(identifier, False) for identifier in identifiers] + [
        (key, True) for key in keys
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labeled_samples(0, 1_000),
        (None, True),
        ("unlabelled", None),
        ("", False),
        ("né", False),
    ]
    return RandomnessModel.fit(
        spark.createDataFrame(rows, "token string, is_secret boolean")
    )


def spans(row: dict, *kinds: str) -> list[tuple]:
    return [tuple(span.values()) for span in row["secrets"] if span["kind"] in kinds]


def test_known_patterns_are_reported_with_code_point_offsets(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "\U0001f600é PassWord = 'hunter2hunter2' api_key:short APIKEY\":12345678",
        "token=token=abcdefg token=a secret=1234567 toKen=12345678 ſecret=12345678",
        f"AKIA{'A' * 11} AKIA{'B' * 12} xAKIAAKIA{'C' * 8}",
        f"{'a' * 31} {'b' * 32}g{'0' * 40} secret={'c' * 32} {'d' * 31}api_key=12345678",
        f"{'f' * 32} token=x " * 3_000,
    ]
    result_rows = collect_sorted(scan_secrets(create_documents_df(spark, texts), model))
    assert [spans(row, "assign", "access", "hex") for row in result_rows] == list(
        map(brute_force.known_secrets, texts)
    )


def test_model_distinguishes_held_out_keys_from_identifiers(spark, model):
    held_out = generate_labeled_samples(1, 100)
    result_rows = collect_sorted(
        scan_secrets(
            create_documents_df(spark, [f"é {token}." for token, _ in held_out]), model
        )
    )
    expected = [
        [("random", 2, 2 + len(token))] * is_secret for token, is_secret in held_out
    ]
    assert sum(
        spans(row, "random") == expected_spans
        for row, expected_spans in zip(result_rows, expected)
    ) >= 0.99 * len(held_out)


def test_model_trained_on_single_class_scores_zero(spark):
    single_class_df = spark.createDataFrame(
        [("Zx9Qk2Lm", True)], "token string, is_secret boolean"
    )
    assert (
        single_class_df.select(
            RandomnessModel.fit(single_class_df).score(F.col("token"))
        ).first()[0]
        == 0
    )


def test_query_detects_secrets_in_sample_data(spark, sample_folder):
    texts = [row["text"] for row in read_sorted_rows(sample_folder, "documents")]
    result_rows = collect_sorted(secret_spans(spark, sample_folder))
    for row, expected_spans in zip(
        result_rows, map(brute_force.known_secrets, texts), strict=True
    ):
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert row["base_sha256"] == brute_force.sha256(",".join(serialized_spans))
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in expected_spans)
            for kind in ("assign", "access", "hex")
        )
    key_doc_flags = [
        row["n_random"] > 0 for row in result_rows if row["n_hex"] or row["n_access"]
    ]
    clean_doc_flags = [
        row["n_random"] > 0
        for row in result_rows
        if row["base_sha256"] == brute_force.sha256("")
    ]
    assert sum(key_doc_flags) >= 0.9 * len(key_doc_flags) > 0 and sum(
        clean_doc_flags
    ) <= 0.005 * len(clean_doc_flags)
