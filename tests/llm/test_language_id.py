import random
import string
import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    create_df,
    collect_sorted,
    read_sorted_rows,
)
from wickwork.llm.language_id import (
    LanguageModel,
    generate_codewords,
    identify_languages,
    nearest_codewords,
)
from wickwork.llm.queries import language_predictions


def generate_language_text(language_id: int, seed: int, n_words: int = 40) -> str:
    """Generate text in a synthetic language, which has its own syllables drawn from a shared alphabet."""
    language_rng = random.Random(language_id)
    text_rng = random.Random(seed)
    syllables = [
        "".join(language_rng.choices(string.ascii_lowercase, k=2)) for _ in range(25)
    ]
    return " ".join(
        "".join(text_rng.choices(syllables, k=text_rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, generate_language_text(n % 9, n), f"l{n % 9}") for n in range(900)] + [
        (0, generate_language_text(0, 0), "l0")
    ] * 500
    return LanguageModel.fit(
        create_df(
            spark, DOCUMENTS_SCHEMA, [*rows, (1, None, "none"), (2, "text", None)]
        ),
        sample_size=270,
    )


@pytest.mark.parametrize("languages", [4, 6, 9, 50])
def test_corrects_single_bit_errors(languages):
    codewords = generate_codewords(languages)
    for flip_mask in 1 - 2 * np.eye(codewords.shape[1]):
        assert nearest_codewords(
            codewords * flip_mask, codewords, np.ones_like(codewords)
        )["best"].tolist() == list(range(languages))


def test_unreliable_bits_are_downweighted():
    codewords = np.array([[1.0, 1.0], [-1.0, -1.0]])
    margins = np.array([[0.5, -0.6]])
    assert nearest_codewords(margins, codewords, np.full((2, 2), 0.5))["best"] == 1
    assert (
        nearest_codewords(margins, codewords, np.array([[0.9, 0.1]] * 2))["best"] == 0
    )


def test_classifies_held_out_texts_in_nine_languages(spark, model):
    texts = [generate_language_text(n % 9, 1_000 + n).upper() for n in range(180)]
    predictions = collect_sorted(
        identify_languages(create_documents_df(spark, texts), model)
    )
    assert [row["lang_pred"] for row in predictions] == [
        f"l{n % 9}" for n in range(180)
    ]
    assert not any(row["ambiguous"] for row in predictions)


def test_handles_non_alphabetic_mixed_language_and_long_texts(spark, model):
    texts = [
        None,
        "",
        "12 \U0001f600 ?!",
        f"{generate_language_text(1, 0, 300)} {generate_language_text(2, 0, 300)}",
    ]
    texts += [
        f"{generate_language_text(1, 0, 500)} {generate_language_text(3, 0, 50_000)}"
    ]
    *non_alphabetic_rows, mixed_row, long_row = collect_sorted(
        identify_languages(create_documents_df(spark, texts), model)
    )
    assert {
        (row["lang_pred"], row["score"], row["ambiguous"])
        for row in non_alphabetic_rows
    } == {("und", 0.0, True)}
    assert mixed_row["ambiguous"] and mixed_row["lang_pred"] in ("l1", "l2")
    assert long_row["lang_pred"] == "l3"


@pytest.mark.parametrize(
    ("texts", "expected"), [([], ("und", 0.0)), (["only english"], ("en", 1.0))]
)
def test_model_trained_on_zero_or_one_language(spark, texts, expected):
    (row,) = identify_languages(
        create_documents_df(spark, ["中文"]),
        LanguageModel.fit(create_documents_df(spark, texts)),
    ).collect()
    assert (row.lang_pred, row.score) == expected


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (
            n,
            generate_language_text(0, n),
            "hidden" if zlib.crc32(b"%d" % n) % 4 == 2 else "shown",
        )
        for n in range(40)
    ]
    create_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions = collect_sorted(language_predictions(spark, str(tmp_path)))
    assert [(row["held_out"], row["lang_pred"]) for row in predictions] == [
        (lang == "hidden", "shown") for *_, lang in rows
    ]


def test_held_out_accuracy_on_sample_data(spark, sample_folder):
    predictions = collect_sorted(language_predictions(spark, sample_folder))
    pairs = zip(predictions, read_sorted_rows(sample_folder, "documents"), strict=True)
    assert (
        np.mean(
            [
                row["lang_pred"] == expected["lang"]
                for row, expected in pairs
                if row["held_out"]
            ]
        )
        >= 0.97
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)
