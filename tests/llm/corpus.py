"""Small test corpora. All texts, including edge cases and malformed inputs, are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "one\0",
    "École ÉCOLE école ß \U0001f600 no\xa0break next\x85line",
    "x" * 5_000,
    "x" * 4_999 + "y",
    "again " * 300,
    "tick tock " * 100,
]


def generate_text(seed: int, n_words: int, per_line: int = 12) -> str:
    """Generate random lowercase words, so that texts with different seeds have no phrases in common."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(tokens[i : i + per_line]) for i in range(0, n_words, per_line)
    )


def mutate_text(text: str, n_edits: int, seed: int, variants: int = 3) -> str:
    """Replace random words, using a small pool of variants so that different copies share edits."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(variants)}"
    return " ".join(words)


def table(schema: pa.Schema, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(
    spark: SparkSession, schema: pa.Schema, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(table(schema, rows))


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        ((doc_id, text, "en", "web") for doc_id, text in enumerate(texts)),
    )


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()


def read_sorted_rows(folder: str, table_name: str) -> list[dict]:
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()
