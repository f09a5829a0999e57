"""Helpers for paths on any Spark-supported file system and for writing named side outputs."""

import logging
import uuid
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Corrupt or missing files must fail the job, regardless of the session configuration.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


class Location:
    """A file or folder accessed through the Hadoop FileSystem API, supporting local disks, HDFS and object stores."""

    def __init__(
        self, spark: SparkSession, path: str, parent: "Location | None" = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._parent = parent

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}", self)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def _hadoop_path(self):
        if self._parent:
            return self._parent._hadoop_path.suffix(
                self.path.removeprefix(self._parent.path)
            )
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        if self._parent:
            return self._parent._file_system
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those Spark treats as hidden. A missing folder has no entries."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        statuses = (
            self._file_system.globStatus(self._hadoop_path.suffix(f"/{pattern}")) or []
        )
        depth = len(pattern.split("/"))
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def size(self) -> int:
        """Return the total size of this file or folder in bytes, or 0 if it does not exist."""
        return (
            self._file_system.getContentSummary(self._hadoop_path).getLength()
            if self.exists()
            else 0
        )

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: "Location") -> None:
        parent = target._hadoop_path.getParent()
        if not self._file_system.exists(parent):
            self._file_system.mkdirs(parent)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        """Write to a hidden temporary file and rename it, so readers never see a partial write."""
        temp_file = self._parent / f".{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class WorkFolder(Location):
    """A uniquely named folder owned by the current job, which can therefore safely delete it."""

    def __init__(self, parent: Location):
        super().__init__(parent.spark, f"{parent.path}/{uuid.uuid4().hex}", parent)

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)


def generate_run_name() -> str:
    """Generate a unique folder name that sorts by run timestamp."""
    return f"run={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"


def save_output(rows: DataFrame, path: str) -> DataFrame:
    """Write a job output as Parquet, log its row count, and return a DataFrame over the written files."""
    observation = Observation()
    rows.observe(observation, F.count("*").alias("rows")).write.mode(
        "overwrite"
    ).parquet(path)
    log.info("wrote %s rows to %s", observation.get["rows"], path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
