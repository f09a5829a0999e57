"""Keyed merge-on-read tables in plain Parquet, with write cost proportional to the rows changed.

Each write adds one folder under ``data`` containing only its inserts, updates and deletes. Data files are
never modified or moved. A numbered manifest in ``_versions`` then lists the folders that make up the
table, so writes are atomic. Reads merge the updates and deletes (revisions) with the inserted rows, and
compaction materializes that merge once enough accumulate. A table supports only one writer at a time.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wickwork.config import DAY, HOUR
from wickwork.functions import times
from wickwork.functions.numbers import floor_div
from wickwork.operators.frames import keep_last, alias_columns, with_bloom_match
from wickwork.runtime import empty_frame, fits_broadcast
from wickwork.sources.folders import STRICT_READ_OPTIONS, Location, WorkFolder

# Idempotency key for a write: either a name or a streaming batch ID.
WriteLabel = str | int | None

# Repartitions rows before a write, so that a large month or product is split across tasks.
Partitioner = Callable[[DataFrame], DataFrame]

PART, CHANGE = "part", "change"
INSERT, REVISE = "insert", "revise"

# Compact a partition when it reaches this many fragments, or when its revisions exceed both size thresholds.
MAX_PIECES = 32
REVISED_SHARE, REVISED_BYTES = 0.25, 32 * 2**20

# Matches Spark data files and partition directories at the top level of a folder.
_PLAIN_PARQUET_GLOB = "{part-*,part=*}"

# Time bucket size. Keys that differ only by timestamp within one bucket share a Bloom filter entry.
_NEAR_SECONDS = 6 * HOUR

_ALL_TIME = "all"
_PERIOD_PREFIX_LENGTHS = {
    "day": len("2025-11-17"),
    "month": len("2025-11"),
    "year": len("2025"),
}
_DAILY_PARTITION_MIN_BYTES = 50 * 2**30
_SHARD_BYTES = 4 * 2**40


@dataclass(frozen=True)
class Layout:
    """A table's partitioning scheme: by the UTC ``period`` of ``timestamp``, then by product hash.

    A partition is the unit of lookup and compaction. Use ``period="day"`` for high-volume feeds,
    and more ``shards`` when corrections affect only a few products.
    """

    period: str | None = "month"
    shards: int = 1

    def __post_init__(self) -> None:
        if (
            self.period is not None and self.period not in _PERIOD_PREFIX_LENGTHS
        ) or self.shards < 1:
            raise ValueError(f"unsupported layout: {self}")

    @classmethod
    def for_size(cls, table_bytes: int) -> "Layout":
        """Partition large tables by day and others by month to avoid small files. Add a shard every few terabytes."""
        return cls(
            "day" if table_bytes > _DAILY_PARTITION_MIN_BYTES else "month",
            table_bytes // _SHARD_BYTES + 1,
        )

    def coarser(self) -> "Layout":
        """Return a coarser layout for an aggregate table derived from this one."""
        return Layout("month" if self.period == "day" else "year", self.shards)

    def partition(self) -> Column:
        """Return an expression for the partition value, such as ``2025-11`` or, if sharded, ``2025-11.3-of-8``."""
        period = F.lit(_ALL_TIME)
        if self.period:
            day = times.day_of(F.col("timestamp")).cast("string")
            period = F.substring(day, 1, _PERIOD_PREFIX_LENGTHS[self.period])
        if self.shards == 1:
            return period
        shard = F.pmod(F.xxhash64("product"), F.lit(self.shards))
        return F.concat(period, F.lit("."), shard, F.lit(f"-of-{self.shards}"))

    def may_hold(self, partition: str, start: int | None, end: int | None) -> bool:
        """Return whether a partition's period overlaps the inclusive range, given in epoch seconds."""
        if not self.period:
            return True
        period = partition.partition(".")[0]
        within_upper_bound = end is None or period <= self._period_of(end)
        return within_upper_bound and (
            start is None or period >= self._period_of(start)
        )

    def _period_of(self, seconds: int) -> str:
        epoch = date(1970, 1, 1)
        days = min(
            max(seconds // DAY, (date.min - epoch).days), (date.max - epoch).days
        )
        return (epoch + timedelta(days)).isoformat()[
            : _PERIOD_PREFIX_LENGTHS[self.period]
        ]


class PartitionFragment(NamedTuple):
    """Metadata for the inserts or revisions that one write added to one partition."""

    version: int
    partition: str
    change: str
    path: str
    size: int


@dataclass
class TableVersion:
    """A snapshot of the table after a commit, including which labelled writes have been applied."""

    number: int = 0
    settings: dict = field(default_factory=dict)
    pieces: list[PartitionFragment] = field(default_factory=list)
    names: list[str] = field(default_factory=list)
    batch: int = -1

    def __post_init__(self) -> None:
        self.pieces = [PartitionFragment(*frag) for frag in self.pieces]


class ParquetTable:
    """A Parquet table with a fixed schema and one row per ``key``. The key determines the row's partition.

    ``layout`` and ``settings`` apply only to a new table; an existing table keeps its stored settings.
    ``before_commit`` is called after a write's files are complete but before they become visible. A folder of
    plain Parquet files without a manifest is rejected, since it would otherwise be read as an empty table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        layout: Layout = Layout(),
        settings: Mapping | None = None,
        before_commit: Callable[[], None] = lambda: None,
    ):
        # A table with revisions is read as a union. Spark 4.1 may plan a join assuming the union preserves
        # its inputs' partitioning and then execute it without that partitioning, which fails the job.
        spark.conf.set("spark.sql.unionOutputPartitioning", "false")
        self.spark = spark
        self.folder = Location(spark, path)
        self.schema: StructType = StructType.fromDDL(schema)
        self.key = list(key)
        self.before_commit = before_commit
        self._version = self._newest(TableVersion())
        if not self._version.number and self.folder.matching(_PLAIN_PARQUET_GLOB):
            raise ValueError(
                f"{path} holds plain Parquet; read it with Spark and append it to a new table"
            )
        self.settings = self._version.settings or {**asdict(layout), **(settings or {})}
        self.layout = Layout(self.settings["period"], self.settings["shards"])
        self._partition = self.layout.partition().alias(PART)

    @property
    def version(self) -> TableVersion:
        self._version = self._newest(self._version)
        if self._version.number and self._version.settings != self.settings:
            raise ValueError(f"{self.folder.path} was not written with {self.settings}")
        return self._version

    def has_applied(self, label: WriteLabel) -> bool:
        return (
            label <= self.version.batch
            if isinstance(label, int)
            else label in self.version.names
        )

    def partitions(self, start: int | None = None, end: int | None = None) -> list[str]:
        """List the existing partitions that may contain timestamps between ``start`` and ``end``, inclusive."""
        existing = {frag.partition for frag in self.version.pieces}
        return sorted(
            name for name in existing if self.layout.may_hold(name, start, end)
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """List the existing partitions that may contain keys from ``rows``, at most one per period and shard."""
        if len(existing := self.partitions()) < 2:
            return existing
        return sorted(
            {
                row[0] for row in rows.select(self._partition).distinct().collect()
            }.intersection(existing)
        )

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. A missing table reads as empty."""
        return self._rows(partitions)

    def append(self, rows: DataFrame, label: WriteLabel = None) -> None:
        """Append rows without reading the table. Their keys must be unique and not already in the table.

        A write with a ``label`` is idempotent, so it is safe to retry. Call
        :meth:`recover` before deriving the rows of any write from the table itself.
        """
        self._change(
            rows.withColumns({CHANGE: F.lit(INSERT), "_deleted": F.lit(False)}),
            label,
            self._in_ranges,
        )

    def upsert(
        self,
        rows: DataFrame,
        label: WriteLabel = None,
        replaces: Callable[[Column, Column], Column] | None = None,
    ) -> None:
        """Insert new rows and update existing ones where ``replaces(new, old)`` is true. Keys must be unique.

        By default, a row is updated if any value differs. On the table side, only candidate key matches and the
        columns that ``replaces`` reads are shuffled. The keys of ``rows`` are evaluated up to three times, so cache
        the input if they are expensive to compute.
        """
        self.recover()
        if not (affected_partitions := self.partitions_of(rows)):
            return self.append(rows, label)
        source_df = rows.select(*self._typed())
        column_names = self.schema.names
        # Build the structs after the join to avoid shuffling all of their fields.
        old_columns = {
            name: F.col(name if name in self.key else f"_old_{name}")
            for name in column_names
        }
        target_df = self._rows_near(source_df, affected_partitions).withColumnsRenamed(
            {name: f"_old_{name}" for name in column_names if name not in self.key}
        )
        new = F.struct(*column_names)
        old = F.struct(*alias_columns(**old_columns))
        is_insert = F.col("_version").isNull()
        changes = (
            source_df.join(target_df, self.key, "left")
            .filter(is_insert | (replaces(new, old) if replaces else new != old))
            .withColumns(
                {
                    CHANGE: F.when(is_insert, INSERT).otherwise(REVISE),
                    "_deleted": F.lit(False),
                }
            )
        )
        self._change(changes, label, _rebalance)

    def replace(
        self, existing_rows: DataFrame, rows: DataFrame, label: WriteLabel = None
    ) -> None:
        """Replace ``existing_rows`` with ``rows``, writing only the differences."""
        joined = self._as_struct(rows, "_new").join(
            self._as_struct(existing_rows, "_old"), self.key, "full"
        )
        self._apply(joined.filter(~F.col("_new").eqNullSafe(F.col("_old"))), label)

    def compact(self, start: int | None = None, end: int | None = None) -> None:
        """Compact each multi-fragment partition in the time range into a single fragment."""
        self.recover()
        selected = set(self.partitions(start, end))
        self._compact(
            lambda pieces: (
                pieces if pieces[0].partition in selected and len(pieces) > 1 else []
            )
        )

    def recover(self) -> None:
        """Complete any pending commit left by a write that was interrupted after writing its files."""
        for version_number in (self.folder / "_pending").names():
            (self.folder / "_pending" / version_number).move_to(
                self.folder / "_versions" / version_number
            )

    def unused_folders(self) -> list[str]:
        """List folders orphaned by compactions and failed writes. Delete them only while the table is not in use."""
        self.recover()
        live_paths = {frag.path for frag in self.version.pieces}
        return [
            (self.folder / path).path
            for path in self.folder.matching("data/*/*/*")
            if path not in live_paths
        ]

    def _newest(self, known: TableVersion) -> TableVersion:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        manifests = self.folder / "_versions"
        number = known.number
        step = 1
        while step:
            number, step = (
                (number + step, 2 * step)
                if (manifests / str(number + step)).exists()
                else (number, step // 2)
            )
        return (
            known
            if number == known.number
            else TableVersion(**json.loads((manifests / str(number)).read_text()))
        )

    def _pieces(self, partitions: Sequence[str] | None) -> list[PartitionFragment]:
        selected = None if partitions is None else set(partitions)
        return [
            frag
            for frag in self.version.pieces
            if selected is None or frag.partition in selected
        ]

    def _rows(self, partitions: Sequence[str] | None) -> DataFrame:
        fragments = self._pieces(partitions)
        revision_fragments = [frag for frag in fragments if frag.change == REVISE]
        revised_partitions = {frag.partition for frag in revision_fragments}
        rows = self._scan(
            [frag for frag in fragments if frag.partition not in revised_partitions]
        )
        if revision_fragments:
            inserts = self._scan(
                [
                    frag
                    for frag in fragments
                    if frag.partition in revised_partitions and frag.change == INSERT
                ]
            )
            revisions = self._scan(revision_fragments)
            if not fits_broadcast(revisions.select(*self.key, "_version")):
                inserts, unchanged = self._near_and_far(
                    inserts, self._scan(revision_fragments)
                )
                rows = rows.union(unchanged)
            is_stale = [
                *(inserts[name] == revisions[name] for name in self.key),
                inserts["_version"] < revisions["_version"],
            ]
            latest = (
                keep_last(revisions, self.key, "_version")
                if len(revision_fragments) > len(revised_partitions)
                else revisions
            )
            rows = rows.union(
                inserts.join(revisions, is_stale, "left_anti")
            ).unionByName(latest.filter("not _deleted"))
        return rows.select(*self.schema.names)

    def _rows_near(self, keys: DataFrame, partitions: Sequence[str]) -> DataFrame:
        """Return a superset of the current rows that match ``keys``, including their ``_version``."""
        fragments = self._pieces(partitions)
        rows = self._scan(fragments)
        if not fits_broadcast(rows):
            rows, _ = self._near_and_far(rows, keys)
        if any(frag.change == REVISE for frag in fragments):
            rows = keep_last(rows, self.key, "_version").filter("not _deleted")
        return rows

    def _near_and_far(
        self, rows: DataFrame, keys: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and non-matches for ``keys``. A Bloom filter avoids shuffling them."""
        bloom_key = [
            (
                floor_div(F.col(name), _NEAR_SECONDS)
                if name == "timestamp"
                else F.col(name)
            )
            for name in self.key
        ]
        flagged = with_bloom_match(rows, keys, bloom_key, "_near")
        return flagged.filter("_near").drop("_near"), flagged.filter("not _near").drop(
            "_near"
        )

    def _scan(self, pieces: Sequence[PartitionFragment]) -> DataFrame:
        schema = (
            StructType([*self.schema])
            .add("_version", "long")
            .add("_deleted", "boolean")
        )
        if not pieces:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).options(
            recursiveFileLookup="true", **STRICT_READ_OPTIONS
        )
        return reader.parquet(*(f"{self.folder.path}/{frag.path}" for frag in pieces))

    def _typed(self) -> list[Column]:
        return [
            F.col(column.name).cast(column.dataType).alias(column.name)
            for column in self.schema
        ]

    def _as_struct(self, rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*self.key, F.struct(*self._typed()).alias(name))

    def _apply(self, diff_df: DataFrame, label: WriteLabel) -> None:
        new, old = F.col("_new"), F.col("_old")
        change_type = F.when(old.isNull(), INSERT).otherwise(REVISE).alias(CHANGE)
        changes = diff_df.select(
            change_type,
            *alias_columns(_row=F.coalesce(new, old), _deleted=new.isNull()),
        )
        self._change(changes.select("_row.*", CHANGE, "_deleted"), label, _rebalance)

    def _change(
        self, changes: DataFrame, label: WriteLabel, spread: Partitioner
    ) -> None:
        self.recover()
        if not self.has_applied(label):
            self._write(changes, spread, label)
            self._compact(_select_for_compaction)

    def _compact(
        self, selector: Callable[[list[PartitionFragment]], list[PartitionFragment]]
    ) -> None:
        """Merge each partition's most recent fragments, as chosen by ``selector``, into their net changes."""
        by_partition = defaultdict(list)
        for frag in self.version.pieces:
            by_partition[frag.partition].append(frag)
        if not (
            selected := [
                frag
                for fragments in by_partition.values()
                for frag in selector(fragments)
            ]
        ):
            return
        inserts, revisions = (
            self._scan(
                [frag for frag in selected if frag.change == change_type]
            ).withColumn("_fresh", F.lit(change_type == INSERT))
            for change_type in (INSERT, REVISE)
        )
        # Each key has at most one row per fragment, so the window can reuse the shuffle that lays out the files.
        rows = self._in_ranges(
            inserts.union(revisions).withColumn(PART, self._partition)
        )
        key_window = Window.partitionBy(PART, *self.key).orderBy("_version")
        flags = {
            "_fresh": F.first("_fresh").over(key_window),
            "_newest": F.lead("_version").over(key_window).isNull(),
        }
        latest = rows.withColumns(flags).filter("_newest")
        latest = latest.filter("not (_fresh and _deleted)").withColumn(
            CHANGE, F.when(latest["_fresh"], INSERT).otherwise(REVISE)
        )
        self._write(latest, lambda rows: rows, retired=frozenset(selected))

    def _in_ranges(self, rows: DataFrame) -> DataFrame:
        """Range-partition rows. This costs a sampling pass, but gives files disjoint key ranges for data skipping."""
        return rows.repartitionByRange(PART, *self.key)

    def _write(
        self,
        changes: DataFrame,
        spread: Partitioner,
        label: WriteLabel = None,
        retired: Collection = (),
    ) -> None:
        snapshot = self.version
        folder = WorkFolder(self.folder / "data")
        next_version = snapshot.number + 1
        version_col = F.lit(next_version).cast("long").alias("_version")
        rows = spread(
            changes.select(
                *map(_validate_column, self.schema),
                version_col,
                "_deleted",
                self._partition,
                CHANGE,
            )
        )
        rows.sortWithinPartitions(PART, CHANGE, *self.key).write.partitionBy(
            PART, CHANGE
        ).parquet(folder.path)

        fragments = [frag for frag in snapshot.pieces if frag not in retired]
        if not (written_paths := folder.matching("*/*")):
            folder.remove()
        for path in written_paths:
            partition, change_type = (
                segment.partition("=")[2] for segment in path.split("/")
            )
            fragments.append(
                PartitionFragment(
                    next_version,
                    partition,
                    change_type,
                    f"data/{folder.name}/{path}",
                    (folder / path).size(),
                )
            )
        if written_paths or retired:
            applied_labels = (
                [*snapshot.names, label] if isinstance(label, str) else snapshot.names
            )
            batch_id = label if isinstance(label, int) else snapshot.batch
            self._commit(
                TableVersion(
                    next_version, self.settings, fragments, applied_labels, batch_id
                )
            )

    def _commit(self, version: TableVersion) -> None:
        (self.folder / "_pending" / str(version.number)).write_text(
            json.dumps(vars(version))
        )
        self.before_commit()
        self.recover()


def _rebalance(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance", PART)


def _validate_column(column: StructField) -> Column:
    value = F.col(column.name).cast(column.dataType)
    if not column.nullable:
        value = F.coalesce(
            value, F.raise_error(f"column {column.name} must not be null")
        )
    return value.alias(column.name)


def _select_for_compaction(pieces: list[PartitionFragment]) -> list[PartitionFragment]:
    """Select the fragments of a partition to compact.

    If revisions exceed the size thresholds, select all fragments. Otherwise, if the count has reached
    ``MAX_PIECES``, select the newer half and extend backwards, stopping at a much larger fragment.
    """
    revised_bytes = sum(frag.size for frag in pieces if frag.change == REVISE)
    if revised_bytes > max(
        REVISED_SHARE * sum(frag.size for frag in pieces), REVISED_BYTES
    ):
        return pieces
    if len(pieces) < MAX_PIECES:
        return []
    start_index = len(pieces) // 2
    while start_index and REVISED_SHARE * pieces[start_index - 1].size <= sum(
        frag.size for frag in pieces[start_index:]
    ):
        start_index -= 1
    return [frag for frag in pieces if frag.version >= pieces[start_index].version]
