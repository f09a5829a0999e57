"""Price move alerts over a stream of trades, processed in arrival order.

Each alert sets the *anchor* (reference) price for the next, so a product's alerts must be computed
sequentially. Scanning every trade that way would put a high-volume product on a single core. However,
a trade that does not alert leaves the state unchanged, and most trades cannot alert regardless of the
earlier anchor. Those are filtered out first, in evenly sized partitions, and only the remaining
candidates are scanned in order.
"""

import bisect
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.config import MICROS_PER_SECOND
from wickwork.functions import times
from wickwork.functions.numbers import floor_div
from wickwork.operators.frames import alias_columns, salted_join, union_all
from wickwork.runtime import cached
from wickwork.sources.folders import save_output
from wickwork.sources.tables import Layout, ParquetTable
from wickwork.streaming.job import StreamJob
from wickwork.streaming.trades import TradeLog, restore_input_columns

_SORT_COLUMNS = ("product", "received", "trade_id")
_ALERT_TRADES_SCHEMA = (
    "product string, received bigint, trade_id bigint, micros bigint, price double"
)
_MOVES_SCHEMA = f"{_ALERT_TRADES_SCHEMA}, anchor double"
_INITIAL_SLICE_SIZE = 256


@dataclass(frozen=True)
class PriceMoveRule:
    """Triggers an alert when a price differs from the anchor by at least the fraction ``move``."""

    move: float

    def alerts(self, price: float | np.ndarray, anchor: float) -> bool | np.ndarray:
        return (price >= anchor * (1 + self.move)) | (price <= anchor * (1 - self.move))

    def candidates(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Filter consecutive trades to those that could trigger an alert for some initial anchor.

        The first alert is always a new high or low within the partition. Any later alert is relative to
        an earlier candidate, so it is enough to track which candidates may still be the anchor.
        """
        current_product, low, high, anchors = None, math.inf, 0.0, []

        def may_alert(prices: np.ndarray) -> np.ndarray:
            is_extreme = (prices < low) | (prices > high)
            return (
                is_extreme
                | self.alerts(prices, anchors[0])
                | self.alerts(prices, anchors[-1])
                if anchors
                else is_extreme
            )

        for batch in batches:
            candidate_indices, prices = [], batch["price"].to_numpy()
            for product, row_range in _product_row_ranges(batch):
                if product != current_product:
                    current_product, low, high, anchors = product, math.inf, 0.0, []
                for index, price in _find_band_breaches(prices, row_range, may_alert):
                    low, high = min(low, price), max(high, price)
                    for end in (0, -1):
                        while anchors and self.alerts(price, anchors[end]):
                            del anchors[end]
                    bisect.insort(anchors, price)
                    candidate_indices.append(index)
            yield batch.iloc[candidate_indices]

    def moves(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Yield each product's first row, with a null ``anchor``, and every subsequent alert."""
        current_product, anchor = None, math.nan

        def is_move(prices: np.ndarray) -> np.ndarray:
            return self.alerts(prices, anchor) | math.isnan(anchor)

        for batch in batches:
            anchor_by_index, prices = {}, batch["price"].to_numpy()
            for product, row_range in _product_row_ranges(batch):
                if product != current_product:
                    current_product, anchor = product, math.nan
                for index, price in _find_band_breaches(prices, row_range, is_move):
                    anchor_by_index[index], anchor = anchor, price
            yield batch.iloc[list(anchor_by_index)].assign(
                anchor=np.fromiter(anchor_by_index.values(), float)
            )


def _product_row_ranges(batch: pd.DataFrame) -> Iterator[tuple[str, range]]:
    products = batch["product"].to_numpy()
    starts = np.flatnonzero(products != np.append(None, products)[:-1]).tolist()
    return zip(products[starts], map(range, starts, [*starts[1:], len(batch)]))


def _find_band_breaches(
    prices: np.ndarray, row_range: range, is_outside_band: Callable
) -> Iterator[tuple[int, float]]:
    """Yield each breach's index and price, scanning in growing slices. The caller updates the band between yields."""
    offset = row_range.start
    step = _INITIAL_SLICE_SIZE
    while offset < row_range.stop:
        breaches = np.flatnonzero(
            is_outside_band(prices[offset : min(offset + step, row_range.stop)])
        )
        if len(breaches):
            yield offset + breaches[0], prices[offset + breaches[0]]
        offset, step = (
            (offset + breaches[0] + 1, _INITIAL_SLICE_SIZE)
            if len(breaches)
            else (offset + step, 4 * step)
        )


class PriceMoveAlerts(StreamJob):
    """Emits an alert whenever a price has moved by ``move`` since the product's last alert.

    The ``anchors`` table holds each product's anchor and last processed trade. Alerts cannot be
    retracted, so a new trade that sorts before that one is written to ``out_of_order``.
    """

    def __init__(self, spark: SparkSession, folder: str, move: float = 0.02):
        super().__init__(spark, folder)
        self.rule = PriceMoveRule(move)
        self.log = TradeLog(spark, f"{folder}/trades")
        self.alerts = ParquetTable(
            spark,
            f"{folder}/alerts",
            f"{_MOVES_SCHEMA}, timestamp bigint",
            _SORT_COLUMNS,
        )
        self.anchors = ParquetTable(
            spark,
            f"{folder}/anchors",
            _ALERT_TRADES_SCHEMA,
            ["product"],
            Layout(period=None),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.anchors.recover()
        if self.anchors.has_applied(batch_id):
            return
        trades = self.log.admit(batch, batch_id)
        position = F.struct("received", "trade_id")
        stored = self.anchors.read().join(
            trades.select("product").distinct(), "product", "left_semi"
        )
        joined = salted_join(
            trades,
            stored.select("product", position.alias("seen")),
            ["product"],
            "trade_id",
            "left",
        )
        is_in_order = F.col("seen").isNull() | (position > F.col("seen"))
        save_output(
            restore_input_columns(joined.where(~is_in_order)),
            f"{self.folder}/out_of_order/batch={batch_id}",
        )

        ordered = (
            joined.where(is_in_order)
            .select(*stored.columns)
            .repartitionByRange(*_SORT_COLUMNS)
            .sortWithinPartitions(*_SORT_COLUMNS)
        )
        candidates = stored.unionByName(
            ordered.mapInPandas(self.rule.candidates, _ALERT_TRADES_SCHEMA)
        ).repartition("product")
        with cached(
            candidates.sortWithinPartitions(*_SORT_COLUMNS).mapInPandas(
                self.rule.moves, _MOVES_SCHEMA
            )
        ) as moves:
            epoch_seconds = floor_div(F.col("micros"), MICROS_PER_SECOND)
            self.alerts.append(
                moves.dropna(subset="anchor").withColumn("timestamp", epoch_seconds),
                batch_id,
            )

            move_position = F.when(F.col("price").isNotNull(), position)
            updated = (
                union_all([moves, trades.select(*_SORT_COLUMNS)])
                .groupBy("product")
                .agg(
                    *alias_columns(
                        seen=F.max(position),
                        anchor=F.max_by(F.struct("micros", "price"), move_position),
                    )
                )
                .select("product", "seen.*", "anchor.*")
            )
            self.anchors.replace(stored, updated, batch_id)

    def result(self) -> DataFrame:
        price, anchor = F.col("price"), F.col("anchor")
        return self.alerts.read().select(
            "trade_id",
            "product",
            *alias_columns(
                traded_at=times.from_micros(F.col("micros")),
                direction=F.when(price >= anchor, "up").otherwise("down"),
                price=price,
                reference_price=anchor,
            ),
        )
