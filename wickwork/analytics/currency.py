"""Convert prices and volumes to a common currency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.config import DAY, USD
from wickwork.functions import times
from wickwork.operators.frames import (
    SMALL_SALT_COUNT,
    keep_first,
    alias_columns,
    salted_join,
)
from wickwork.operators.graph import breadth_first_search
from wickwork.operators.ranges import asof_join
from wickwork.runtime import materialize
from wickwork.schemas import CANDLE_KEY


def daily_turnover(
    candles: DataFrame, products: DataFrame, max_age: int = DAY
) -> DataFrame:
    """Compute daily USD turnover per base asset, using rates at most ``max_age`` seconds old."""
    closes = candles.select(*CANDLE_KEY, "close", "volume")
    is_usd = F.col("quote_asset") == USD
    rate_pair = F.concat("quote_asset", F.lit(f"-{USD}")).alias("product")
    rate_pairs = products.filter(~is_usd).select("quote_asset", rate_pair).distinct()
    rates = salted_join(closes, rate_pairs, ["product"], "timestamp").select(
        "quote_asset", "timestamp", F.col("close").alias("rate")
    )

    usd_candles, non_usd_candles = (
        salted_join(closes, products.filter(condition), ["product"], "timestamp")
        for condition in (is_usd, ~is_usd)
    )
    rate = F.col("rate")
    aggregations = {
        "n_candles": F.count("*"),
        "n_unpriced": F.count_if(rate.isNull()),
        "usd_turnover": F.sum(F.col("volume") * F.col("close") * rate),
    }
    return (
        asof_join(non_usd_candles, rates, ["quote_asset"], max_age, "product")
        .unionByName(usd_candles.withColumn("rate", F.lit(1.0)))
        .groupBy("base_asset", times.day_of(F.col("timestamp")).alias("day"), "product")
        .agg(*alias_columns(**aggregations))
        .groupBy("base_asset", "day")
        .agg(
            F.count("*").alias("n_products"),
            *(F.sum(name).alias(name) for name in aggregations),
        )
    )


def conversion_rates(candles: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each asset's USD rate along the shortest path of trading pairs, using their latest closes.

    Ties in path length are broken by the edge with the latest candle, then by the smallest product ID.
    """

    def build_edge(asset_col: str, parent_col: str) -> Column:
        is_base = F.lit(asset_col == "base_asset")
        return F.struct(
            *alias_columns(
                asset=F.col(asset_col), nearer=F.col(parent_col), is_base=is_base
            )
        )

    bidirectional_edges = F.array(
        build_edge("base_asset", "quote_asset"), build_edge("quote_asset", "base_asset")
    )
    edges = materialize(
        candles.groupBy("product")
        .agg(
            *alias_columns(
                staleness=-F.max("timestamp"), close=F.max_by("close", "timestamp")
            )
        )
        .join(products, "product")
        .select("product", "staleness", "close", F.inline(bidirectional_edges))
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        parent_rate = F.col("known")
        close = F.col("close")
        frontier_rates = frontier.select(
            *alias_columns(nearer=F.col("asset"), known=F.col("usd_rate"))
        )
        candidates = salted_join(
            edges, frontier_rates, ["nearer"], "product", salts=SMALL_SALT_COUNT
        ).select(
            "asset",
            *alias_columns(
                via_product=F.col("product"),
                usd_rate=F.when(F.col("is_base"), parent_rate * close).otherwise(
                    parent_rate / close
                ),
                preference=F.struct("staleness", "product"),
            ),
        )
        return keep_first(candidates, ["asset"], "preference").drop("preference")

    usd_root = candles.sparkSession.range(1, numPartitions=1).select(
        *alias_columns(
            asset=F.lit(USD),
            via_product=F.lit(None).cast("string"),
            usd_rate=F.lit(1.0),
        )
    )
    assets = products.select(
        F.explode(F.array("base_asset", "quote_asset")).alias("asset")
    ).distinct()
    asset_rates = assets.join(
        breadth_first_search(usd_root, "asset", expand_frontier), "asset", "left"
    )
    return asset_rates.select("asset", "hops", "via_product", "usd_rate")
