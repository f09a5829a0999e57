"""Small general-purpose DataFrame operators."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wickwork.runtime import fits_broadcast

# The lookup is replicated once per salt, so use fewer salts unless it is much smaller than the other side.
DEFAULT_SALT_COUNT = 32
SMALL_SALT_COUNT = 4

# Bloom filter size in 64-bit words. Holds four million values at a 5% false positive rate.
_BLOOM_FILTER_WORDS = 2**19


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def evaluate_once(rows: DataFrame, **expressions: Column) -> DataFrame:
    """Add expensive columns so that predicate pushdown does not recompute them for each later filter."""
    return rows.select("*", F.inline(F.array(F.struct(*alias_columns(**expressions)))))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
    salts: int = DEFAULT_SALT_COUNT,
) -> DataFrame:
    """Join ``rows`` to a much smaller ``lookup``, salting the join key to handle skew.

    A lookup that is known to be small is broadcast, so ``rows`` are not shuffled; pass a computed
    lookup through ``with_size_stats`` first. Otherwise each key's rows are split into ``salts`` buckets
    by a hash of ``salt_by``, which is deterministic across task retries. No later step can depend on
    that partitioning, so adaptive query execution can still split skewed partitions further.
    """
    salted_rows, salted_lookup = _add_salt(rows, lookup, salt_by, salts)
    return salted_rows.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def salted_conditional_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: str,
    condition: Column,
    how: str,
) -> DataFrame:
    """Like :func:`salted_join`, with ``condition`` as an additional join predicate."""
    left, right = _add_salt(rows, lookup, salt_by, DEFAULT_SALT_COUNT)
    aliases = {name: f"_lookup_{name}" for name in (*on, "_salt")}
    keys_match = [F.col(name) == F.col(alias) for name, alias in aliases.items()]
    return left.join(
        right.withColumnsRenamed(aliases), [*keys_match, condition], how
    ).drop("_salt", *aliases.values())


def salted_semi_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: str,
    condition: Column,
) -> DataFrame:
    """Return the ``rows`` that match ``lookup`` on the join key and ``condition``, using a salted semi join."""
    return salted_conditional_join(rows, lookup, on, salt_by, condition, "left_semi")


def _add_salt(
    rows: DataFrame, lookup: DataFrame, salt_by: str, salts: int
) -> tuple[DataFrame, DataFrame]:
    if fits_broadcast(lookup):
        return rows.withColumn("_salt", F.lit(0)), F.broadcast(lookup).withColumn(
            "_salt", F.lit(0)
        )
    salted_rows = rows.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(salts)))
    return salted_rows, lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )


def with_bloom_match(
    rows: DataFrame, lookup: DataFrame, on: Sequence[Column], output_col: str
) -> DataFrame:
    """Flag rows whose ``on`` values may occur in ``lookup``, with rare false positives and no false negatives.

    Only a Bloom filter of bounded size is broadcast, so ``rows`` are not shuffled, and unflagged rows
    can skip the shuffle of an exact join. The values must have the same types on both sides.
    """
    key_hash = F.xxhash64(*on)
    one = F.lit(1).cast("long")
    word_index = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (F.call_function("shiftleft", one, i) for i in bit_positions),
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return (
        rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
        .withColumn(output_col, F.col("_bits").bitwiseAND(mask).eqNullSafe(mask))
        .drop("_word", "_bits")
    )


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: str, **extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key, plus any ``extra_aggs`` over the key's rows.

    Rows that tie on ``order_by`` must be exact duplicates. Uses an aggregation rather than a window,
    so each key's rows are reduced map-side before the shuffle.
    """
    return _deduplicate_by_key(rows, keys, order_by, F.max_by, extra_aggs)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: str, **extra_aggs: Column
) -> DataFrame:
    """Like :func:`keep_last`, but keep the row with the lowest ``order_by``."""
    return _deduplicate_by_key(rows, keys, order_by, F.min_by, extra_aggs)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    agg_func: Callable,
    extra_aggs: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in (*keys, *extra_aggs)]
    grouped = rows.groupBy(*keys)
    if isinstance(rows.schema[order_by].dataType, NumericType):
        # Separate fixed-width buffers allow hash aggregation; a struct forces sort aggregation.
        return grouped.agg(
            *(agg_func(name, order_by).alias(name) for name in value_cols),
            *alias_columns(**extra_aggs),
        )
    deduplicated = grouped.agg(
        agg_func(F.struct(*value_cols), order_by).alias("_row"),
        *alias_columns(**extra_aggs),
    )
    return deduplicated.select(*keys, "_row.*", *extra_aggs)
