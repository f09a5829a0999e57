"""DataFrame utilities shared by the corpus operators: surrogate keys, scratch tables and skew joins.

Operators pack the caller's columns into a struct named ``row`` to avoid collisions with working columns.
A result column replaces an input column of the same name; all other input columns are returned as is.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wickwork.operators.frames import alias_columns
from wickwork.runtime import create_intermediate_folder, task_count
from wickwork.sources.folders import STRICT_READ_OPTIONS

Materializer = Callable[[DataFrame], DataFrame]

# Maximum number of keys to salt. Any other key holds less than 1 / HOT_KEYS of the rows.
HOT_KEYS = 100_000
_ROWS_PER_SALT = 1_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_NUMBER_BITS = 33


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct and add the given working columns."""
    return rows.select(F.struct("*").alias("row"), *alias_columns(**columns))


def unpack_rows(packed: DataFrame, *kept: str, **computed: Column) -> DataFrame:
    """Restore the input columns from the ``row`` struct, followed by the result columns."""
    result_names = {name.lower() for name in (*kept, *computed)}
    input_names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    results = packed.select("row", *kept, *alias_columns(**computed))
    return results.select(
        *(F.col("row")[name].alias(name) for name in input_names), *kept, *computed
    )


def with_surrogate_key(documents: DataFrame) -> DataFrame:
    """Return ``(row, key)``, where ``key`` is a unique integer that increases with ``doc_id``.

    Unique, non-null integer ids are used as is. Otherwise the rows are numbered once, with null ids last
    and ties broken by text, so that duplicate rows count as separate documents.
    """
    if isinstance(documents.select("doc_id").schema[0].dataType, IntegralType):
        invalid_ids = (
            documents.groupBy("doc_id")
            .count()
            .filter(F.col("doc_id").isNull() | (F.col("count") > 1))
        )
        if invalid_ids.isEmpty():
            return pack_rows(documents, key=F.col("doc_id").cast("long"))
    order = (
        F.col("row.doc_id").asc_nulls_last(),
        F.col("row.text"),
        F.xxhash64(F.col("row").cast("string")),
    )
    return with_row_number(pack_rows(documents), "key", *order)


def with_row_number(rows: DataFrame, name: str, *order: Column) -> DataFrame:
    """Add a zero-based row number in the given order, using a distributed sort and per-partition offsets."""
    sorted_rows = save(
        rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _ROW_NUMBER_BITS).cast("int")
    sizes = dict(sorted_rows.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(index, 0) for index in range(max(sizes, default=0))),
    ]
    return sorted_rows.withColumn(
        name, F.get(F.lit(offsets), partition_id) + F.col(name) % 2**_ROW_NUMBER_BITS
    )


def join_document_results(
    documents: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each document to at most one narrow result row. A shuffle hash join avoids sorting the texts."""
    return documents.join(results.hint("shuffle_hash"), "key", how)


def save(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` in the shared scratch folder and clean up the upstream shuffle files.

    Inside a ``scratch_scope``, the table is deleted when the scope exits.
    """
    spark = rows.sparkSession
    path = (
        f"{folder or create_intermediate_folder(spark).path}/corpus-{uuid.uuid4().hex}"
    )
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).options(**STRICT_READ_OPTIONS).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`save` whose tables are deleted when the context exits."""
    folder = create_intermediate_folder(spark)
    try:
        yield lambda rows: save(rows, folder.path)
    finally:
        folder.remove()


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    count: str,
    salt_by: Sequence[str],
) -> DataFrame:
    """Inner join to a materialized ``lookup`` of any size, whose ``count`` column holds the rows per join key.

    Only hot keys are salted, each in proportion to its count, which keeps lookup replication low.
    """
    n_salts = F.least(
        F.ceil(F.col(count) / _ROWS_PER_SALT), F.lit(task_count(rows.sparkSession))
    )
    hot_keys = (
        lookup.filter(F.col(count) > _ROWS_PER_SALT)
        .orderBy(F.desc(count), *on)
        .limit(HOT_KEYS)
    )
    salt_counts = F.broadcast(hot_keys.select(*on, n_salts.cast("int").alias("salts")))
    fanout = F.coalesce("salts", F.lit(1))
    salted_rows = rows.join(salt_counts, list(on), "left").withColumn(
        "salt", F.pmod(F.hash(*salt_by), fanout)
    )
    replicated_lookup = lookup.join(salt_counts, list(on), "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), fanout - 1))
    )
    return (
        salted_rows.drop("salts")
        .join(replicated_lookup.drop("salts"), [*on, "salt"])
        .drop("salt")
    )


def bucket_count(spark: SparkSession, items: int, per_bucket: int) -> int:
    """Return the bucket count for about ``per_bucket`` items each, rounded up to a multiple of the task count."""
    n_tasks = task_count(spark)
    return n_tasks * max(math.ceil(items / per_bucket / n_tasks), 1)


def group_by_bucket(rows: DataFrame) -> GroupedData:
    """Group by ``bucket``, assigning buckets to partitions round-robin; hash partitioning would cause skew."""
    bucketed = rows.withColumn("bucket", F.col("bucket").cast("int"))
    return bucketed.repartitionById(task_count(rows.sparkSession), "bucket").groupBy(
        "bucket"
    )


def null_safe_key(*names: str) -> Column:
    """Build a string join key from the given columns, in which nulls match like any other value."""
    return F.to_json(F.array(*(F.col(name).cast("string") for name in names)))
