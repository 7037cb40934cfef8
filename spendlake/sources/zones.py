"""The zone store: raw, conform, quarantine and clean tables as Parquet folders.

Layout under one root folder (a shared file system or object store):

* ``raw/``        partitioned by ``source_system`` and ``load_date``; appends
                  skip rows already present, so a replay adds nothing.
* ``conform/``    partitioned by ``batch``; each batch overwrites only its own
                  folder, so a replayed batch replaces its earlier output.
* ``quarantine/<name>/`` partitioned by ``batch``, like conform.
* ``clean/``      a versioned table (see ``versions``) partitioned by
                  ``source_system`` and ``month``; a merge writes only the
                  partitions its updates touch.
* ``gcp_lines/``  a versioned table of parsed export lines, partitioned by
                  usage day, from which days are computed anew.

One job at a time may write to a store.  ``staged/`` can be cleared when none runs.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions import expressions as E
from spendlake.functions import schemas as S
from spendlake.operators import merge
from spendlake.sources.versions import Files, VersionedTable

RAW_LAYOUT_DDL = S.RAW_DDL + ", load_date date"
CLEAN_LAYOUT_DDL = S.CLEAN_DDL + ", month date"
#: Starts the note that names the files an incremental load began with.
SEED = "seed:"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to the folder given to ``SparkContext.setCheckpointDir``, and in
    a local session, where nothing is shared, to a new temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local") and \
            not spark.sparkContext.master.startswith("local-cluster"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spendlake-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; pass an explicit folder")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under ``spark.checkpoint.dir``."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def rebalanced(df: DataFrame, *cols: str) -> DataFrame:
    """Cluster rows by the output partition columns before a partitioned write.

    The ``rebalance`` hint shuffles by the columns so each table partition
    is written by few tasks (few files), and adaptive execution splits a
    skewed (hot) partition and merges small ones, so one busy day or source
    is still written in parallel.
    """
    return df.hint("rebalance", *cols)


def in_partitions(rows: DataFrame, *cols: str) -> F.Column:
    """True where each of `cols` has a value that occurs in `rows`, as a literal filter.

    `cols` partition a stored table, so their values are as few as its folders
    and scans of that table skip all others.
    """
    found = rows.select(*[F.collect_set(F.struct(c)).alias(c) for c in cols]).first()
    kinds = {c: rows.schema[c].dataType for c in cols}
    keep = F.lit(True)
    for c in cols:
        values = [r[0] for r in found[c]]
        given = F.col(c).isin([F.lit(v).cast(kinds[c]) for v in values if v is not None])
        keep = keep & (given | F.col(c).isNull() if None in values else given)
    return keep


@contextmanager
def persisted(df: DataFrame):
    """Keep ``df`` cached (memory, spilling to disk) while several outputs read it.

    A lost executor's blocks are recomputed from the lineage.
    """
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def batch_key(batch_ts: str | dt.datetime) -> str:
    """Folder-safe name of a batch time."""
    if isinstance(batch_ts, dt.datetime):
        batch_ts = batch_ts.strftime("%Y-%m-%dT%H:%M:%SZ")
    return "".join(ch if ch.isalnum() else "_" for ch in str(batch_ts))


class ZoneStore:
    """Reads and writes the zones under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.clean_table = VersionedTable(spark, self.path("clean"), CLEAN_LAYOUT_DDL, ["source_system", "month"])
        self.gcp_lines = VersionedTable(spark, self.path("gcp_lines"), S.USAGE_DDL + ", usage_day date", ["usage_day"])

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def read_or_empty(self, path: str, ddl: str) -> DataFrame:
        found = self.read_existing(path, ddl)
        return found if found is not None else self.spark.createDataFrame([], S.ddl(ddl))

    def read_existing(self, path: str, ddl: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(S.ddl(ddl)).parquet(path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    # raw -----------------------------------------------------------------
    def raw(self) -> DataFrame:
        """The raw zone in its column order (partition columns are read last)."""
        cols = S.ddl(RAW_LAYOUT_DDL).fieldNames()
        return self.read_or_empty(self.path("raw"), RAW_LAYOUT_DDL).select(*cols)

    def append_raw(self, rows: DataFrame) -> None:
        """Append raw rows not yet stored, keyed by (origin, line_no).

        ``rows`` has the raw columns; ``load_date`` is the landing day.  They are read
        several times, so they should come from parsed rows that are kept.
        """
        new = self.not_stored(rows.withColumn("load_date", F.to_date("created_at")))
        (rebalanced(new.select(*S.ddl(RAW_LAYOUT_DDL).fieldNames()), "source_system", "load_date")
         .write.mode("append").partitionBy("source_system", "load_date")
         .parquet(self.path("raw")))

    def without_copies(self, rows: DataFrame, *key: str) -> DataFrame:
        """One row per key.  Only rows whose key repeats are shuffled whole.

        The repeated keys are stored first, so that their size is known and few of
        them are broadcast.
        """
        repeated = self.staged(
            rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            .select(*[F.col(k).alias(f"_{k}") for k in key]), "repeated_keys")
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]
        return rows.join(repeated, same, "left_anti").unionByName(
            rows.join(repeated, same, "left_semi").dropDuplicates([*key]))

    def not_stored(self, rows: DataFrame) -> DataFrame:
        """Rows whose key the raw zone lacks.

        Only keys of the sources and landing days of ``rows`` are read.  Those
        already stored are found with a semi join of the narrow key columns, so the
        raw text is not shuffled for it; the (usually empty) set of repeated keys is
        then removed with an anti join that adaptive execution broadcasts when it is
        small.
        """
        stored = self.read_existing(self.path("raw"), RAW_LAYOUT_DDL)
        if stored is None:
            return rows
        keys = ["source_system", "load_date", "origin", "line_no"]
        existing = stored.where(in_partitions(rows, "source_system", "load_date")).select(*keys)
        incoming = rows.select(*keys)
        cond = [incoming[k].eqNullSafe(existing[k]) for k in keys]
        repeated = incoming.join(existing, cond, "left_semi")
        cond = [rows[k].eqNullSafe(repeated[k]) for k in keys]
        return rows.join(repeated, cond, "left_anti")

    # conform and quarantine ------------------------------------------------
    def conform(self) -> DataFrame:
        return self.read_or_empty(self.path("conform"), S.CONFORM_DDL + ", batch string")

    def write_conform(self, rows: DataFrame, batch: str) -> None:
        """Write one batch's conform rows, replacing that batch's earlier output."""
        (rows.select(*S.ddl(S.CONFORM_DDL).fieldNames())
         .write.mode("overwrite").parquet(self.path("conform", f"batch={batch}")))

    def write_quarantine(self, rows: DataFrame, name: str, batch: str) -> None:
        rows.write.mode("overwrite").parquet(self.path("quarantine", name, f"batch={batch}"))

    def quarantine(self, name: str, ddl: str) -> DataFrame:
        return self.read_or_empty(self.path("quarantine", name), ddl + ", batch string")

    def staged(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` written once to a new folder, for jobs that derive several outputs."""
        path = self.path("staged", f"{name}-{uuid.uuid4().hex}")
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    # clean -----------------------------------------------------------------
    def clean(self) -> DataFrame:
        """The clean zone in its column order (partition columns are read last)."""
        return self.clean_by_month().select(*S.CLEAN_COLUMNS)

    def clean_by_month(self, rows: DataFrame | None = None) -> DataFrame:
        """The clean zone, or some of its files' rows, with the partition column month.

        Folders cannot tell an empty source label from a missing one, which a
        clean key never has.
        """
        rows = self.clean_table.read() if rows is None else rows
        return rows.withColumn("source_system", F.coalesce("source_system", F.lit("")))

    def _new_clean_files(self, rows: DataFrame) -> Files:
        out = rows.select(*S.CLEAN_COLUMNS).withColumn("month", E.month_start("start_date"))
        return self.clean_table.write(rebalanced(out, "source_system", "month"))

    def write_clean(self, rows: DataFrame, replace_all: bool = False) -> None:
        """Write clean rows; only the (source, month) partitions present are replaced."""
        self.clean_table.publish(self._new_clean_files(rows), "none" if replace_all else "others")

    def start_clean(self, rows: DataFrame) -> None:
        """Use ``rows`` as the clean table if the store has none yet."""
        if not self.clean_table.current().number:
            self.write_clean(rows, replace_all=True)

    def seed(self) -> DataFrame | None:
        """The clean table as it was before an incremental load started."""
        notes = self.clean_table.current().notes
        seeds = [n.removeprefix(SEED) for n in notes if n.startswith(SEED)]
        return self.clean_by_month(self.clean_table.files(*seeds)) if seeds else None

    def write_seed(self, rows: DataFrame) -> None:
        """Store the starting clean table, all of it or nothing."""
        files = self._new_clean_files(rows)
        self.clean_table.publish(files, "none", [SEED + files.write])

    def seeded(self) -> bool:
        return any(n.startswith(SEED) for n in self.clean_table.current().notes)

    def merge_clean(self, updates: DataFrame, batch_ts: str | dt.datetime,
                    protect_seed: bool = False) -> None:
        """Upsert unique spend rows into the clean zone, touching only their partitions.

        Updates with a null in their key are quarantined instead.  The clean
        key is validated on the new files (unique and non-null); a violation
        aborts before they become part of the table.
        """
        from spendlake.operators.spend import key_check

        ensure_checkpoint_dir(self.spark)
        # The updates are read twice (partition list and merge): materialise once.
        updates = updates.checkpoint(eager=True)
        keyed = F.lit(True)
        for c in ("start_date", "resource_group", "source_system"):
            keyed = keyed & F.col(c).isNotNull()
        found = updates.agg(F.count(F.lit(1)).alias("n"), F.count_if(~keyed).alias("unkeyed")).first()
        if found["unkeyed"]:
            self.write_quarantine(updates.where(~keyed).withColumn("reason", F.lit("null_key")),
                                  "null_keys", batch_key(batch_ts))
            updates = updates.where(keyed)
        if found["n"] == found["unkeyed"]:
            return
        parts = merge.touched_partitions(updates)
        current = self.clean_by_month().where(in_partitions(parts, "source_system", "month"))
        touched = current.join(parts, ["source_system", "month"], "left_semi").drop("month")
        protected = None
        if protect_seed:
            seed = self.seed()
            if seed is None:
                seed = self.spark.createDataFrame([], S.ddl(CLEAN_LAYOUT_DDL))
            protected = seed.join(parts, ["source_system", "month"], "left_semi")
        files = self._new_clean_files(merge.upsert(touched, updates, batch_ts, protected))
        if key_check(self.clean_by_month(self.clean_table.files(files.write))).limit(1).count() > 0:
            raise ValueError("clean key violated by the merge; nothing written")
        self.clean_table.publish(files)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), "spendlake", f"{name}-{uuid.uuid4().hex}")
