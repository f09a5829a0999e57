"""Base class for streaming jobs, and utilities for replaying recorded data through them."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wickwork.runtime import is_local_mode, setting, task_count
from wickwork.sources.folders import STRICT_READ_OPTIONS, Location

_MAX_FILES_PER_DELIVERY = 1_000


def read_landing_stream(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Stream the Parquet files that arrive under ``path``. Pass ``maxBytesPerTrigger`` to limit batch size."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", **STRICT_READ_OPTIONS
    )
    return reader.options(**options).parquet(path)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables under ``folder``.

    After a failure, Spark retries the last micro-batch with the same batch ID, so :meth:`process`
    must be idempotent.
    """

    output_mode = "append"
    usual_partitions: int | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output is passed to :meth:`process`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the main output."""

    def start(
        self,
        *streams: DataFrame,
        trigger_interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Run a micro-batch every ``trigger_interval`` or, if unset, process the available data and stop.

        Every state partition writes files in every batch, so the session's shuffle partition count,
        tuned for large batch jobs, is not used. ``partitions`` cannot be changed after the first run.
        Unless the job sets ``usual_partitions``, it defaults to one per core in local mode and is
        required on a cluster, where the number of cores can vary.
        """
        partitions = partitions or self.usual_partitions
        if not partitions and not is_local_mode(self.spark):
            raise ValueError("give the number of partitions for a stream on a cluster")
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        partitions = partitions or self.spark.sparkContext.defaultParallelism
        with setting(self.spark, "spark.sql.shuffle.partitions", partitions):
            return writer.start()


class Recording:
    """Replays recorded rows into a landing directory under ``folder``, ordered by ``arrival_columns``.

    Rows are split into at least ``min_deliveries`` deliveries, and more for large recordings, to keep
    the batch size bounded. Rows with equal arrival values always share a delivery.
    Without ``arrival_columns``, rows are delivered in storage order, which avoids a shuffle.
    """

    def __init__(
        self,
        rows: DataFrame,
        arrival_columns: Sequence[str],
        folder: str,
        min_deliveries: int = 3,
        rows_per_delivery: int = 30_000_000,
    ):
        self.spark = rows.sparkSession
        self.schema = rows.schema
        self.waiting = Location(self.spark, f"{folder}/waiting")
        self.landing = Location(self.spark, f"{folder}/landing")
        num_rows = rows.count()
        num_deliveries = max(min_deliveries, math.ceil(num_rows / rows_per_delivery))
        fill_ratio = num_rows / num_deliveries / rows_per_delivery
        self.delivery_files = min(
            task_count(self.spark), int(fill_ratio * _MAX_FILES_PER_DELIVERY) + 1
        )
        if not self.landing.exists():
            num_files = num_deliveries * self.delivery_files
            if arrival_columns:
                writer = rows.repartitionByRange(num_files, *arrival_columns).write
            else:
                writer = rows.write.option(
                    "maxRecordsPerFile", math.ceil(num_rows / num_files)
                )
            writer.mode("overwrite").parquet(self.waiting.path)
            self.landing.make_folder()
        if not arrival_columns:
            self.delivery_files = max(
                (len(self.waiting.names()) + len(self.landing.names()))
                // num_deliveries,
                1,
            )

    def stream(self) -> DataFrame:
        return read_landing_stream(self.spark, self.landing.path, self.schema)

    def deliver(self) -> int:
        """Move the next delivery to the landing directory and return the number of files still pending."""
        file_names = sorted(
            self.waiting.names(), key=lambda name: int(name.split("-")[1])
        )
        for name in file_names[: self.delivery_files]:
            (self.waiting / name).move_to(self.landing / name)
        return len(file_names[self.delivery_files :])


def replay(job: StreamJob, *recordings: Recording) -> DataFrame:
    """Replay recordings through a job, restarting it from its checkpoint for each delivery."""
    partitions = job.usual_partitions or (
        None if is_local_mode(job.spark) else task_count(job.spark)
    )
    while True:
        num_pending_files = sum(recording.deliver() for recording in recordings)
        job.start(
            *(recording.stream() for recording in recordings), partitions=partitions
        ).awaitTermination()
        if not num_pending_files:
            return job.result()
