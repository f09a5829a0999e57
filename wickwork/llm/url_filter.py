"""Allow or block pages by URL host and path, without joining the pages to the rules."""

import math
import string

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.llm.arrays import list_sizes, build_list_array
from wickwork.llm.bloom_cascade import (
    build_cascade,
    estimate_cascade_bytes,
    cascade_contains,
)
from wickwork.llm.tables import pack_rows, save, unpack_rows, workspace
from wickwork.operators.frames import evaluate_once, alias_columns, union_all

VERDICTS = ("allow", "block")
CASCADE_BYTES = 32 * 2**20

# Field order defines precedence: when several rules match a URL, the greatest struct wins.
_RULE_SCHEMA = (
    "struct<length:int,host_length:int,verdict:string,host:string,path:string>"
)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_cascade_bytes: int = CASCADE_BYTES,
) -> DataFrame:
    """Annotate each page with the ``host`` and ``path`` of its ``url``, the matched ``rule`` and the ``verdict``.

    A rule ``(host, path, verdict)`` matches its host and all subdomains when its path is a prefix of the
    page's path. The longest rule wins; ties go to the longer host, then to ``block``. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    One pass over the URLs enumerates all candidate rules. A Bloom filter cascade built over that universe
    gives exact membership tests in a few bytes per rule, so pages are classified without being shuffled.
    If the cascade would exceed ``max_cascade_bytes``, the rules are sharded by hash, with one pass per shard.

    Returns one row per input row and reads only ``url``, which may be of any length. A null, empty or
    schemeless URL has an empty host and path. Rules are deduplicated, a null path matches the whole host,
    and rules with a missing host or an unknown verdict are ignored.
    """
    spark = pages.sparkSession
    valid_rules = rules.filter(
        (F.length("host") > 0) & F.col("verdict").isin(*VERDICTS)
    )
    rules = valid_rules.select(
        _rule_struct(
            _ascii_lower(F.col("host")), F.coalesce("path", F.lit("")), F.col("verdict")
        ).alias("rule")
    )
    df = evaluate_once(
        pack_rows(pages),
        host=extract_host(F.col("row.url")),
        path=extract_path(F.col("row.url")),
    )
    candidates = _candidate_rules(rules)

    candidates_df = df.select(
        F.explode(candidates).alias("rule"), F.lit(False).alias("listed")
    )
    keys = union_all([candidates_df, rules.withColumn("listed", F.lit(True))]).select(
        *_rule_hashes(F.col("rule")), "listed"
    )
    universe = keys.groupBy("high", "low").agg(
        *alias_columns(listed=F.max("listed"), unseen=F.min("listed"))
    )
    with workspace(spark) as store:
        universe = store(universe.filter("not unseen").drop("unseen"))
        key_counts = universe.agg(
            F.count_if("listed"), F.count_if(~F.col("listed"))
        ).first()
        num_shards = math.ceil(estimate_cascade_bytes(*key_counts) / max_cascade_bytes)
        df = df.withColumn("best", F.lit(None).cast(_RULE_SCHEMA))
        for shard in range(num_shards):
            shard_keys = universe.filter(F.pmod("low", F.lit(num_shards)) == shard)
            cascade = spark.sparkContext.broadcast(
                build_cascade(
                    shard_keys.filter("listed"), shard_keys.filter("not listed"), store
                )
            )
            df = _with_best_rule(
                save(df) if shard else df, candidates, cascade, shard, num_shards
            )
    rule = F.concat("best.host", "best.path")
    verdict = F.coalesce("best.verdict", F.lit(default))
    return unpack_rows(df, "host", "path", rule=rule, verdict=verdict)


def _candidate_rules(rules: DataFrame) -> Column:
    """Enumerate the rules that could match a row, limited to the host depths and path lengths in ``rules``."""
    aggregates = F.collect_set(F.size(F.split("rule.host", r"\."))), F.collect_set(
        F.length("rule.path")
    )
    depths, lengths = (
        F.lit(sorted(values)).cast("array<int>")
        for values in rules.agg(*aggregates).first()
    )
    suffixes = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    prefixes = F.transform(lengths, lambda length: F.left("path", length))

    def build_host_rules(host: Column) -> Column:
        def build_path_rules(path: Column) -> Column:
            return F.array(
                *(_rule_struct(host, path, F.lit(verdict)) for verdict in VERDICTS)
            )

        return F.flatten(F.transform(F.array_distinct(prefixes), build_path_rules))

    return F.flatten(F.transform(F.array_distinct(suffixes), build_host_rules))


def _with_best_rule(
    df: DataFrame, candidates: Column, cascade: Broadcast, shard: int, num_shards: int
) -> DataFrame:
    @F.arrow_udf("array<boolean>")
    def is_listed(keys: pa.Array) -> pa.Array:
        high, low = (keys.flatten().field(name).to_numpy() for name in ("high", "low"))
        return build_list_array(
            list_sizes(keys),
            (low % num_shards == shard) & cascade_contains(cascade.value, high, low),
        )

    flags = is_listed(
        F.transform("candidates", lambda rule: F.struct(*_rule_hashes(rule)))
    )
    flagged_df = evaluate_once(df, candidates=candidates).withColumn("listed", flags)
    best_rule = F.array_max(
        F.zip_with("listed", "candidates", lambda flag, rule: F.when(flag, rule))
    )
    return flagged_df.select(
        "row", "host", "path", F.greatest("best", best_rule).alias("best")
    )


def _rule_struct(host: Column, path: Column, verdict: Column) -> Column:
    lengths = alias_columns(
        length=F.length(host) + F.length(path), host_length=F.length(host)
    )
    return F.struct(*lengths, *alias_columns(verdict=verdict, host=host, path=path))


def _rule_hashes(rule: Column) -> list[Column]:
    return alias_columns(
        high=F.xxhash64(F.lit(0), rule), low=F.xxhash64(F.lit(1), rule)
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
