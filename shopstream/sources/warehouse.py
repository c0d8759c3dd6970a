"""The warehouse on plain Parquet: change logs resolved on read, merged as they grow.

Parquet tables cannot be updated in place, so every keyed table is a change
log. Each writer (a stream's micro-batch, or a batch backfill) writes its
accepted change rows, with their version columns, to its own directory::

    <root>/<table>/source=<writer>/batch_id=<n>/[<partition column>=<v>/]part-*.parquet

A replayed micro-batch overwrites exactly its own directory, which makes the
fan-out idempotent. The current table is ``latest_by_key`` over all change rows.

``ChangeLog.merge`` combines finished batches into a *run*: one change row per
key, sorted, and split into hash buckets of a bounded size where rows are looked
up by key. Reads take the runs and the batches after them. A run is merged again
once later ones have grown to its size, so there are few runs, and a row is
rewritten only as often as the table doubles. Each merge adds one row to the
table's list of runs, so readers see either the old runs or the new ones.

``compact`` writes the resolved table to a new location, sorted on the clustering
key, and never overwrites a path it reads.
"""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.operators.tables import latest_by_key, sort_for_storage
from shopstream.schemas import TableSpec

BATCH_COLUMN = "batch_id"
SOURCE_COLUMN = "source"


def join_path(root: str, *parts: str) -> str:
    """Join path parts with '/', keeping URI schemes such as s3a:// intact."""
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def work_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run, under the cluster's shared checkpoint folder.

    The folder comes from the session setting ``spark.checkpoint.dir`` (or the
    context's checkpoint directory). Only a local session with neither set gets
    a private temporary folder; on a cluster an unset folder is an error, since
    a machine-local folder would not be shared by the executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        base = tempfile.mkdtemp(prefix="shopstream-")
        spark.sparkContext.setCheckpointDir(base)
    return join_path(base, "shopstream", purpose, uuid.uuid4().hex)


BUCKET_COLUMN = "key_bucket"


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows written to a fresh shared folder and read back, for results that are used several times."""
    path = work_root(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def full_text_folders(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows read from text-named folders, with empty names restored.

    Parquet folders keep empty text as null; the partition columns are never null
    themselves. Filters on the column still select folders.
    """
    return rows.withColumn(spec.partition_by, F.coalesce(spec.partition_by, F.lit(""))) if spec.partition_by else rows


def laid_out(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows dealt out by folder, large folders over several tasks, in clustering order."""
    return sort_for_storage(rows.hint("rebalance", F.col(spec.partition_by)), spec.clustering, spec.partition_by)


def partitioned_table(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Write a keyed table to a fresh folder, partitioned as its spec says, and read it back."""
    path = join_path(work_root(rows.sparkSession, "tables"), spec.name)
    laid_out(rows, spec).write.partitionBy(spec.partition_by).parquet(path)
    written = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return full_text_folders(written, spec).select(*spec.columns)


@dataclass(frozen=True)
class Run:
    """Merged change rows of all batches up to a number per source; ``path`` is relative to the warehouse."""

    path: str
    row_count: int
    buckets: int
    through: dict[str, int] = field(default_factory=dict)


RUNS_SCHEMA = "generation long, runs array<struct<path: string, row_count: long, buckets: int, through: map<string, long>>>"


@dataclass
class ChangeLog:
    """One keyed table stored as a change log under ``root``.

    ``combine`` reduces change rows to one per key without changing what the table
    holds; by default the row with the greatest ``version`` stays. With ``bucket_by``
    the runs are split into hash buckets of these key columns, a folder each, so
    that looking up some keys reads only the buckets they fall in. There are as
    many buckets as keep each near ``bucket_rows`` rows.
    """

    spec: TableSpec
    root: str
    data_schema: T.StructType
    version: tuple[str, ...] = ("offset", "partition")
    bucket_by: tuple[str, ...] = ()
    bucket_rows: int = 4_000_000
    combine: Callable[[DataFrame], DataFrame] | None = None

    @property
    def path(self) -> str:
        return join_path(self.root, self.spec.name)

    @property
    def runs_path(self) -> str:
        return join_path(self.root, "_runs", self.spec.name)

    def read_schema(self, folders: Sequence[str] = (SOURCE_COLUMN, BATCH_COLUMN)) -> T.StructType:
        """The columns of change rows, those that name folders last."""
        fields = [*self.data_schema.fields, T.StructField(SOURCE_COLUMN, T.StringType()), T.StructField(BATCH_COLUMN, T.LongType())]
        fields.append(T.StructField(BUCKET_COLUMN, T.LongType()))
        last = [*folders, self.spec.partition_by]
        plain = [f for f in fields if f.name not in last and f.name != BUCKET_COLUMN]
        return T.StructType(plain + [f for c in last for f in fields if f.name == c])

    def create(self, spark: SparkSession) -> None:
        """Create the table if missing, as a file without rows."""
        self._show_columns(spark, join_path(self.path, f"{SOURCE_COLUMN}=none", f"{BATCH_COLUMN}=-1"))

    def _show_columns(self, spark: SparkSession, folder: str) -> None:
        """Write a file without rows that shows the columns to readers without a schema, such as SQL views.

        Its folder is named by a word, or they would take days for dates and codes for numbers.
        """
        columns = [f for f in self.data_schema.fields if f.name != self.spec.partition_by]
        target = join_path(folder, f"{self.spec.partition_by}=none") if self.spec.partition_by else folder
        spark.createDataFrame([], T.StructType(columns)).write.mode("ignore").parquet(target)

    def write_batch(self, changes: DataFrame, source: str, batch_id: int) -> None:
        """Write one batch of change rows, replacing that batch's earlier attempt.

        A partitioned table's rows are rebalanced on the partition column, so a
        small folder gets one file per batch, and a folder with much of the batch
        is split over several tasks. With few folders the rows stay where they are,
        and each task writes its own file per folder.
        """
        target = join_path(self.path, f"{SOURCE_COLUMN}={source}", f"{BATCH_COLUMN}={batch_id}")
        rows = changes.select(*[f.name for f in self.data_schema.fields])
        if self.spec.partition_by:
            rows = sort_for_storage(rows, self.spec.clustering, self.spec.partition_by) if self.spec.few_folders else laid_out(rows, self.spec)
            table_writer(rows).mode("overwrite").partitionBy(self.spec.partition_by).parquet(target)
        else:
            table_writer(rows).mode("overwrite").parquet(target)

    # ------------------------------------------------------------------ runs

    def _last_list(self, spark: SparkSession) -> Row | None:
        """The newest list of runs; none before the table's first merge."""
        try:
            return spark.read.schema(RUNS_SCHEMA).parquet(self.runs_path).orderBy(F.desc("generation")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def runs(self, spark: SparkSession) -> list[Run]:
        """The runs in use, the oldest and largest first."""
        listed = self._last_list(spark)
        return [Run(**r.asDict()) for r in listed["runs"]] if listed else []

    def _use_runs(self, spark: SparkSession, runs: list[Run]) -> None:
        listed = self._last_list(spark)
        rows = [(listed["generation"] + 1 if listed else 1, [asdict(r) for r in runs])]
        spark.createDataFrame(rows, RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(self.runs_path)

    def read_run(self, spark: SparkSession, run: Run) -> DataFrame:
        folders = [BUCKET_COLUMN] if self.bucket_by else []
        return full_text_folders(spark.read.schema(self.read_schema(folders)).parquet(join_path(self.root, run.path)), self.spec)

    def later_batches(self, spark: SparkSession, runs: list[Run]) -> DataFrame:
        """The change rows of all batches that no run covers; the others' folders are not read."""
        rows = full_text_folders(spark.read.schema(self.read_schema()).parquet(self.path), self.spec)
        return rows.where(~covered(runs[-1].through)) if runs else rows

    def bucket_of(self, buckets: int, columns: Sequence[str] | None = None) -> F.Column:
        """Buckets are powers of two, so a bucket's rows fall into few buckets of any other number."""
        return F.pmod(F.xxhash64(*(columns or self.bucket_by)), F.lit(buckets))

    def merge(
        self, spark: SparkSession, finished: Mapping[str, int] | None = None, growth: int = 2, ended: bool = False
    ) -> None:
        """Merge finished batches, and the runs less than ``growth`` times as large, into a new run.

        ``finished`` names sources' last complete batches; of any other source all but
        the newest are taken as complete, as a stream ends one batch before it starts
        the next. Once all streams have ended without a failure (``ended``), the newest are
        complete too. One merge of a table may run at a time, beside any number of readers
        and the streams. Batches that a run covers are not read any more and may be
        removed from storage.
        """
        runs = self.runs(spark)
        later = self.later_batches(spark, runs)
        newest = later.groupBy(SOURCE_COLUMN).agg(F.max(BATCH_COLUMN)).collect()
        finished = {r[0]: r[1] if ended else r[1] - 1 for r in newest} | dict(finished or {})
        fresh = later.where(covered(finished))
        row_count, through = fresh.count(), {**(runs[-1].through if runs else {}), **finished}
        if not row_count:
            return
        parts = [fresh]
        while runs and runs[-1].row_count < growth * row_count:
            row_count += runs[-1].row_count
            parts.append(self.read_run(spark, runs.pop()))
        path = join_path("_merged", self.spec.name, uuid.uuid4().hex)
        buckets = 1 << max(row_count // self.bucket_rows, 0).bit_length()
        self._write_run(union_all(parts), buckets, join_path(self.root, path))
        written = self.read_run(spark, Run(path, 0, buckets)).count()
        self._use_runs(spark, [*runs, Run(path, written, buckets, through)])

    def _write_run(self, changes: DataFrame, buckets: int, target: str) -> None:
        folder = BUCKET_COLUMN if self.bucket_by else self.spec.partition_by
        if self.combine:
            changes = self.combine(changes)
        if self.bucket_by:
            changes = changes.withColumn(BUCKET_COLUMN, self.bucket_of(buckets))
        rows = changes.hint("rebalance", F.col(folder)) if self.combine and folder else self.latest_in_order(changes, folder)
        rows = sort_for_storage(rows, self.spec.storage_order, folder)
        writer = with_bloom_filters(table_writer(rows), self.spec)
        (writer.partitionBy(folder) if folder else writer).parquet(target)
        if self.spec.partition_by and not self.bucket_by:
            self._show_columns(rows.sparkSession, target)

    def drop_runs(self, spark: SparkSession) -> None:
        """Go back to the batches alone, and empty the runs' files."""
        runs = self.runs(spark)
        if not runs:
            return
        self._use_runs(spark, [])
        for run in runs:
            spark.createDataFrame([], self.read_schema([])).write.mode("overwrite").parquet(join_path(self.root, run.path))

    # ----------------------------------------------------------------- reads

    def combined(self, changes: DataFrame) -> DataFrame:
        return self.combine(changes) if self.combine else latest_by_key(changes, self.spec.key, self.version)

    def latest_in_order(self, changes: DataFrame, folder: str | None) -> DataFrame:
        """The latest change per key, dealt out by folder and storage order.

        These columns are part of the key or follow from it, so a key's changes fall into
        one range, and the rows move between tasks only once.
        """
        order = ([folder] if folder else []) + [c for c, _ in self.spec.storage_order]
        return latest_by_key(changes.repartitionByRange(*order), list(dict.fromkeys([*order, *self.spec.key])), self.version)

    def changes(self, spark: SparkSession) -> DataFrame:
        """The change rows that make up the table, replaced ones included as far as they are still kept."""
        runs = self.runs(spark)
        columns = self.read_schema().fieldNames()
        return union_all([self.later_batches(spark, runs), *[self.read_run(spark, r) for r in runs]]).select(*columns)

    def changes_for(self, spark: SparkSession, keys: DataFrame, last_batch: int) -> DataFrame:
        """The change rows that some keys have up to a batch.

        The columns of ``keys`` are named as in the table and include those of
        ``bucket_by``. Of each run only the buckets of these keys are read. Their
        numbers come to the driver, at most one per bucket.
        """
        runs = self.runs(spark)
        parts = [self.later_batches(spark, runs).where(F.col(BATCH_COLUMN) <= last_batch)]
        if not runs and parts[0].isEmpty():
            return spark.createDataFrame([], self.read_schema())
        most = max((r.buckets for r in runs), default=1)
        touched = {r[0] for r in keys.select(self.bucket_of(most)).distinct().collect()} if most > 1 else {0}
        for run in runs:
            wanted = {t % run.buckets for t in touched}
            rows = self.read_run(spark, run)
            parts.append(rows.where(F.col(BUCKET_COLUMN).isin(wanted)) if len(wanted) < run.buckets else rows)
        rows = union_all(parts).select(*self.read_schema().fieldNames())
        return rows.join(keys, keys.columns, "left_semi")

    def current(self, spark: SparkSession) -> DataFrame:
        """The table's rows: the latest change per primary key."""
        return self.combined(self.changes(spark)).select(*self.spec.columns)

    def query(self, spark: SparkSession) -> str:
        """SQL that gives the table's rows, for tables without a ``combine`` of their own.

        It reads the runs now in use and every batch after them, also those written
        later. A merge leaves its result as it is, but a new query then reads less.
        """
        runs = self.runs(spark)
        inner = dict.fromkeys([*self.spec.columns, *self.spec.key, *self.version])
        shown = ", ".join(f"coalesce({c}, '') AS {c}" if c == self.spec.partition_by else quoted(c) for c in inner)
        merged = [f"{SOURCE_COLUMN} = '{source}' AND {BATCH_COLUMN} <= {last}" for source, last in (runs[-1].through if runs else {}).items()]
        later = f" WHERE NOT ({' OR '.join(merged)})" if merged else ""
        parts = [f"SELECT {shown} FROM parquet.{quoted(self.path)}{later}"]
        parts += [f"SELECT {shown} FROM parquet.{quoted(join_path(self.root, run.path))}" for run in runs]
        key, version = ", ".join(map(quoted, self.spec.key)), ", ".join(f"{quoted(c)} DESC" for c in self.version)
        ranked = f"SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {version}) AS _rank FROM ({' UNION ALL '.join(parts)})"
        return f"SELECT {', '.join(map(quoted, self.spec.columns))} FROM ({ranked}) WHERE _rank = 1"


def quoted(name: str) -> str:
    """A name or path as SQL takes it, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


def covered(through: Mapping[str, int]) -> F.Column:
    """Whether a change row's batch is among those up to a number per source."""
    conditions = [(F.col(SOURCE_COLUMN) == source) & (F.col(BATCH_COLUMN) <= last) for source, last in through.items()]
    return functools.reduce(lambda a, b: a | b, conditions, F.lit(False))


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """The rows of all parts, by column name; a column that only some have is null in the others."""
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def table_writer(rows: DataFrame) -> DataFrameWriter:
    """The writer of the warehouse's files: their long ids and JSON texts take much less room with Zstandard."""
    return rows.write.option("compression", "zstd")


def with_bloom_filters(writer, spec: TableSpec):
    """The writer with bloom filters on the columns that are looked up, sized to the values actually written."""
    for column in spec.bloom_filters:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    return writer.option("parquet.bloom.filter.adaptive.enabled", "true") if spec.bloom_filters else writer


def compact(spark: SparkSession, log: ChangeLog, target_root: str) -> str:
    """Write a change log's current rows to a new folder, sorted on the clustering key.

    The target is a new path under ``target_root``; the change log is only
    read. Compacting the compacted output again yields the same rows.
    """
    target = join_path(target_root, log.spec.name)
    rows = log.latest_in_order(log.combine(log.changes(spark)) if log.combine else log.changes(spark), log.spec.partition_by)
    rows = sort_for_storage(rows.select(*log.spec.columns), log.spec.storage_order, log.spec.partition_by)
    writer = with_bloom_filters(table_writer(rows).mode("errorifexists"), log.spec)
    if log.spec.partition_by:
        writer = writer.partitionBy(log.spec.partition_by)
    writer.parquet(target)
    return target


def table_file(data_dir: str, name: str) -> str:
    """Where a named input table lives inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else join_path(data_dir, f"{name}.parquet")
