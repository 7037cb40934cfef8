"""Partitioned Parquet tables that change in one step.

Files of a table are never replaced.  Every write puts its partitions into a new
folder under ``files/``, which no reader sees until a new version under
``versions/`` lists it.  A reader thus sees the table as it was before a change or
after it, also when the job that makes the change stops at any point, and a frame
read earlier stays valid.  Folders that no version in use lists can be removed by
the storage's own retention rules.  One job at a time may write to a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION_DDL = "partitions array<struct<name: string, write: string>>, notes array<string>, version bigint"


class Files(NamedTuple):
    """New files, with the names of the partitions they belong to."""

    write: str
    partitions: list[str]


class Version(NamedTuple):
    number: int
    #: Each partition's name with the writes that hold its files.
    partitions: list[tuple[str, str]]
    notes: list[str]


class VersionedTable:
    """A table under ``path`` with the columns ``ddl``, partitioned by the last of them, ``by``."""

    def __init__(self, spark: SparkSession, path: str, ddl: str, by: list[str]):
        self.spark, self.path, self.by = spark, path, by
        self.schema = StructType.fromDDL(f"{ddl}, write string")

    def _name(self) -> F.Column:
        """A partition's name; folders cannot tell an empty text from a missing value."""
        return F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in self.by])

    def current(self) -> Version:
        """The newest complete version; number 0 if nothing was published yet."""
        try:
            versions = self.spark.read.schema(VERSION_DDL).parquet(f"{self.path}/versions")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return Version(0, [], [])
        newest = versions.agg(F.max("version")).first()[0]
        if newest is None:
            return Version(0, [], [])
        row = versions.where(F.col("version") == newest).first()
        return Version(newest, [tuple(p) for p in row["partitions"]], row["notes"])

    def files(self, *writes: str) -> DataFrame:
        """All rows of some writes, published or not."""
        if not writes:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", f"{self.path}/files").parquet(
            *[f"{self.path}/files/write={w}" for w in writes])

    def read(self, version: Version | None = None) -> DataFrame:
        """The rows of a version, by default the current one; scans list only files it has."""
        listed = (version or self.current()).partitions
        rows = self.files(*sorted({write for _, write in listed}))
        here = F.concat_ws("/", "write", self._name())
        return rows.where(here.isin([f"{write}/{name}" for name, write in listed])).drop("write")

    def write(self, rows: DataFrame) -> Files:
        """Write rows to new files, as they are dealt over tasks; no reader sees them yet."""
        write = uuid.uuid4().hex
        columns = [c for c in self.schema.fieldNames() if c != "write"]
        rows.select(*columns).write.partitionBy(*self.by).parquet(f"{self.path}/files/write={write}")
        return Files(write, sorted({self._name_of(path) for path in self.files(write).inputFiles()}))

    def _name_of(self, path: str) -> str:
        """The name of a file's partition, from its folders `column=value`; special characters are escaped there."""
        folders = unquote(path).split("/")[-1 - len(self.by):-1]
        values = [unquote(folder.partition("=")[2]) for folder in folders]
        return "/".join("" if v == "__HIVE_DEFAULT_PARTITION__" else v for v in values)

    def publish(self, files: Files, keep: str = "others", notes: Iterable[str] = ()) -> None:
        """Make new files part of the table, in a new version.

        They replace the partitions that they have; with ``keep="all"`` they add to
        them and with ``keep="none"`` they are the whole table.  Notes add up over versions.
        """
        before, new = self.current(), set(files.partitions)
        kept = [p for p in before.partitions if keep == "all" or (keep == "others" and p[0] not in new)]
        row = ([*kept, *[(name, files.write) for name in files.partitions]], sorted({*before.notes, *notes}))
        (self.spark.createDataFrame([row], VERSION_DDL.rsplit(",", 1)[0]).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/versions/version={before.number + 1}"))
