"""Keyed result tables on plain parquet.

Parquet has no ``MERGE``, so a keyed table is a log of writes: each write
lands in its own ``batch_id=N`` folder (overwritten as a whole if the same
batch is written again, so a retried micro-batch changes nothing), and
reading keeps, per key, the row of the highest batch -- the last write wins,
null fields included, as with a key-value store's upsert. Rows with a null
key field are never written, as a key-value store would refuse them.

A streaming job counts its micro-batches from 0 again when it starts with a new
checkpoint. Each checkpoint therefore gets a *run* number, kept inside it, and
writes are ordered by run first: the newest job's rows win, and no other row is lost.

:meth:`KeyedTable.reset` empties a table by moving on to its next *generation*, a
fresh folder. Creating the generation's marker file is the one step in which
this happens, so readers see the old table or the empty one, nothing between.

Reading is one aggregation keyed on the table key (``max_by`` over the
whole row struct). :meth:`KeyedTable.compact` stores the resolved table as
of batch N as a snapshot beside the log; reads then start from the latest
snapshot and scan only the batches after it, so a long-running job's reads
stay proportional to the table, not to its whole history.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanewatch import files
from lanewatch.schemas import POLLUTION_SCHEMA, RESULT_KEY, TRAFFIC_SCHEMA

BATCH = "batch_id"
# Batch B of run R is write number R << RUN_SHIFT | B.
RUN_SHIFT = 40


@dataclass
class WriteLog:
    """Numbered writes below ``path``, in the folder of the current generation."""

    path: str
    schema: T.StructType

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def generation(self, spark: SparkSession) -> int:
        """Number of the last reset, 0 if there was none. Resets and runs are counted together."""
        return max(files.numbers(spark, f"{self.path}/_generations"), default=0)

    def folder(self, spark: SparkSession) -> str:
        """Where the current generation's writes lie."""
        return f"{self.path}/generation-{self.generation(spark):06d}"

    def reset(self, spark: SparkSession) -> None:
        """Empty the table in one step. Files of earlier generations stay, unread. No job may be writing to the table."""
        files.write_marker(spark, f"{self.path}/_generations/{files.claim_next(spark, f'{self.path}/_runs'):06d}")

    def progress(self, spark: SparkSession, job: str) -> str:
        """A checkpoint folder for ``job`` that belongs to the current generation: after a reset the job starts anew."""
        return f"{self.path}/_progress/{self.generation(spark):06d}/{job}"

    def first_batch(self, spark: SparkSession, checkpoint: str) -> int:
        """The write number of batch 0 of the job that keeps its progress in ``checkpoint``.

        A checkpoint from before a reset is refused: its job would skip the
        messages that the emptied table lacks.
        """
        run = files.run_number(spark, checkpoint, f"{self.path}/_runs")
        if run < self.generation(spark):
            raise ValueError(f"{checkpoint} holds the progress of a job on {self.path} from before the table was emptied")
        return run << RUN_SHIFT

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Store ``rows`` as write number ``batch_id``; writing the same number again replaces it."""
        rows.select(*self.columns).write.mode("overwrite").parquet(f"{self.folder(rows.sparkSession)}/{BATCH}={int(batch_id):018d}")

    def foreach_batch(self, spark: SparkSession, checkpoint: str):
        """A ``foreachBatch`` function that stores each micro-batch of the job with this checkpoint."""
        first = self.first_batch(spark, checkpoint)

        def write(batch: DataFrame, batch_id: int) -> None:
            self.write_batch(batch, first + batch_id)

        return write


@dataclass
class KeyedTable(WriteLog):
    """A keyed table at ``path`` with columns ``schema`` and primary key ``key``.

    ``least``: keep the row with the smallest values in these columns instead of the
    last one written. ``totals``: columns that are added up over all writes; a job that
    lost its checkpoint must fill such a table from empty, or it adds everything twice.
    """

    key: list[str] = field(default_factory=lambda: list(RESULT_KEY))
    drop_null_keys: bool = True
    catalog_log: str | None = None
    compact_every: int | None = None
    least: tuple[str, ...] = ()
    totals: tuple[str, ...] = ()

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows`` as write number ``batch_id``; writing the same batch again replaces it."""
        spark = rows.sparkSession
        if self.drop_null_keys:
            for k in self.key:
                rows = rows.where(F.col(k).isNotNull())
        super().write_batch(rows, batch_id)
        if self.catalog_log:
            folder = f"{self.folder(spark)}/{BATCH}={int(batch_id):018d}"
            spark.sql(f"ALTER TABLE {self.catalog_log} ADD IF NOT EXISTS PARTITION ({BATCH}={int(batch_id)}) LOCATION '{folder}'")
        if self.compact_every and (int(batch_id) + 1) % self.compact_every == 0:
            self.compact(spark, upto=int(batch_id))

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The current table (or the table as of batch ``upto``): per key, the row that stays."""
        folder = self.folder(spark)
        if not files.exists(spark, folder):
            return spark.createDataFrame([], self.schema)
        log = spark.read.schema(T.StructType(self.schema.fields + [T.StructField(BATCH, T.LongType())])).parquet(folder)
        if upto is not None:
            log = log.where(F.col(BATCH) <= upto)
        bases = [n for n in files.numbers(spark, f"{folder}-snapshots", "upto=") if upto is None or n <= upto]
        if bases:
            base = bases[-1]
            snapshot = spark.read.schema(self.schema).parquet(f"{folder}-snapshots/upto={base:018d}")
            log = snapshot.withColumn(BATCH, F.lit(base).cast("long")).unionByName(log.where(F.col(BATCH) > base))
        return self.latest(log)

    def compact(self, spark: SparkSession, upto: int | None = None) -> int | None:
        """Store the table as of batch ``upto`` (default: the last written) as a snapshot; return that batch."""
        folder = self.folder(spark)
        if upto is None:
            upto = max(files.numbers(spark, folder, f"{BATCH}="), default=None)
        if upto is not None:
            self.read(spark, upto).write.mode("overwrite").parquet(f"{folder}-snapshots/upto={int(upto):018d}")
        return upto

    def latest(self, log: DataFrame) -> DataFrame:
        """Per key, the row of ``log`` that stays."""
        values = [c for c in self.columns if c not in self.key and c not in self.totals]
        stays = F.min_by(F.struct(*values), F.struct(*self.least)) if self.least else F.max_by(F.struct(*values), F.col(BATCH))
        latest = log.groupBy(*self.key).agg(stays.alias("_row"), *[F.sum(c).cast(self.schema[c].dataType).alias(c) for c in self.totals])
        return latest.select(*self.key, *self.totals, *[F.col(f"_row.{v}").alias(v) for v in values]).select(*self.columns)

    def latest_sql(self, log_table: str) -> str:
        """SQL text of :meth:`latest` over the catalog table ``log_table``, for tables where the last write wins."""
        values = [c for c in self.columns if c not in self.key]
        keys = ", ".join(f"`{k}`" for k in self.key)
        packed = ", ".join(f"`{v}`" for v in values)
        unpacked = ", ".join(f"_row.`{v}` AS `{v}`" for v in values)
        return (f"SELECT {keys}, {unpacked} FROM (SELECT {keys}, max_by(struct({packed}), `{BATCH}`) AS _row "
                f"FROM {log_table} GROUP BY {keys})")


def pollution_table(path: str, drop_null_keys: bool = True) -> KeyedTable:
    return KeyedTable(path, POLLUTION_SCHEMA, drop_null_keys=drop_null_keys)


def traffic_table(path: str, drop_null_keys: bool = True, additions: bool = False) -> KeyedTable:
    """``additions``: each write adds to the vehicle counts instead of replacing them."""
    return KeyedTable(path, TRAFFIC_SCHEMA, drop_null_keys=drop_null_keys, totals=("vehicleCount",) if additions else ())


class SnapshotTable(WriteLog):
    """A table rewritten whole on every trigger; readers see the latest complete snapshot."""

    def read(self, spark: SparkSession) -> DataFrame:
        """The last snapshot written (empty if none)."""
        folder = self.folder(spark)
        written = [n for n in files.names(spark, folder) if n.startswith(f"{BATCH}=")]
        if not written:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{folder}/{written[-1]}")


def register_result_tables(spark: SparkSession, namespace: str, root: str,
                           compact_every: int | None = None,
                           names: tuple[str, ...] = ("pollution", "traffic")) -> dict[str, KeyedTable]:
    """Register the ``pollution`` and ``traffic`` tables below ``root`` in ``namespace``, with the rows they hold.

    ``names`` picks which of the two to register. Each is registered twice:
    ``<name>_log``, the partitioned write log (every write adds its batch
    partition), and ``<name>``, a view resolving the log to the current row
    per key; every ``compact_every`` batches a snapshot is stored to keep
    reads short. Earlier entries of the same names are dropped from the
    catalog; no files are touched.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{root}'")
    makers = {"pollution": pollution_table, "traffic": traffic_table}
    tables = {name: makers[name](f"{root}/{name}") for name in names}
    for name, table in tables.items():
        log, folder = f"`{namespace}`.`{name}_log`", table.folder(spark)
        files.make_folder(spark, folder)
        spark.sql(f"DROP VIEW IF EXISTS `{namespace}`.`{name}`")
        spark.sql(f"DROP TABLE IF EXISTS {log}")
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema.fields)
        spark.sql(
            f"CREATE TABLE {log} ({ddl}, `{BATCH}` bigint) USING parquet "
            f"PARTITIONED BY (`{BATCH}`) LOCATION '{folder}'"
        )
        spark.sql(f"MSCK REPAIR TABLE {log}")
        spark.sql(f"CREATE VIEW `{namespace}`.`{name}` AS {table.latest_sql(log)}")
        table.catalog_log = log
        table.compact_every = compact_every
    return tables


def reset_result_tables(spark: SparkSession, namespace: str, root: str,
                        compact_every: int | None = None,
                        names: tuple[str, ...] = ("pollution", "traffic")) -> dict[str, KeyedTable]:
    """Empty the result tables below ``root`` and register them anew, under the same names and at the same place.

    Jobs that fill them must start from new progress, as :meth:`WriteLog.progress` gives it.
    """
    for name in names:
        WriteLog(f"{root}/{name}", T.StructType()).reset(spark)
    return register_result_tables(spark, namespace, root, compact_every, names)
