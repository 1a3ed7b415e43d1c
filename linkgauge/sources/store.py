"""The summary store: one Parquet table of replaceable cells plus a build ledger.

A *cell* is one (granularity, direction, period). Cells are written with
dynamic partition overwrite, so rewriting a cell replaces exactly that cell
and leaves the others untouched. A cell built with no rows has its partition
path overwritten with an empty result, so older rows disappear. After the
cells, one ledger row per cell is appended (never rewritten); the ledger is
what a rerun consults to skip finished cells, so a job stopped half-way
rebuilds only what it had not recorded.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgauge import schemas as S

CELL_COLS = ["granularity", "direction", "period_start", "period_end"]
STORE_SCHEMA = T.StructType([
    T.StructField("period_start", T.DateType()), T.StructField("period_end", T.DateType()),
    T.StructField("granularity", T.StringType()), T.StructField("direction", T.StringType()),
    *[T.StructField(k, S.KEY_TYPES[k]) for k in S.ALL_KEYS],
    T.StructField("sample_count", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in S.percentile_columns()],
])
LEDGER_SCHEMA = T.StructType([
    T.StructField("period_start", T.DateType()), T.StructField("period_end", T.DateType()),
    T.StructField("granularity", T.StringType()), T.StructField("direction", T.StringType()),
    T.StructField("row_count", T.LongType()), T.StructField("sample_total", T.LongType()),
    T.StructField("fingerprint", T.StringType()), T.StructField("started_at", T.TimestampType()),
    T.StructField("duration_seconds", T.DoubleType()),
])

# Version of the summary definition; part of every cell's fingerprint.
SUMMARY_DEFINITION = "nearest-rank p1,5,10,25,50,75,90,95,99; latency/loss labels inverted; v1"


def fingerprint(direction: str, granularity: str) -> str:
    """Identifies how a cell is built; equal for cells built the same way."""
    text = f"{SUMMARY_DEFINITION}|{direction}|{','.join(S.GRANULARITY_KEYS[granularity])}"
    return hashlib.sha256(text.encode()).hexdigest()


def to_store_rows(summary: DataFrame, direction: str, granularity: str | None = None) -> DataFrame:
    """Shape a summary (one direction) into store columns."""
    cols = []
    for f in STORE_SCHEMA.fields:
        if f.name in summary.columns:
            cols.append(F.col(f.name).cast(f.dataType))
        elif f.name == "direction":
            cols.append(F.lit(direction).alias("direction"))
        elif f.name == "granularity":
            cols.append(F.lit(granularity).alias("granularity"))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return summary.select(*cols)


class SummaryStore:
    """Cells under ``root/cells`` and the ledger under ``root/ledger``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.cells_path = f"{self.root}/cells"
        self.ledger_path = f"{self.root}/ledger"

    # ------------------------------------------------------------- reading
    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(jpath)

    def table(self) -> DataFrame:
        if not self._exists(self.cells_path):
            return self.spark.createDataFrame([], STORE_SCHEMA)
        return self.spark.read.schema(STORE_SCHEMA).option("basePath", self.cells_path).parquet(self.cells_path) \
            .select(*STORE_SCHEMA.fieldNames())

    def ledger(self) -> DataFrame:
        if not self._exists(self.ledger_path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)

    def recorded_cells(self) -> DataFrame:
        """Cells with a ledger row and the fingerprint of their latest build."""
        from pyspark.sql import Window
        w = Window.partitionBy(*CELL_COLS).orderBy(F.desc("started_at"))
        return (self.ledger().withColumn("_r", F.row_number().over(w)).where("_r = 1")
                .select(*CELL_COLS, "fingerprint", "row_count"))

    def read_cell(self, direction: str, granularity: str, start: dt.date, end: dt.date) -> DataFrame:
        """Rows of one stored cell; a cell never built is an error."""
        S.check_direction(direction)
        S.check_granularity(granularity)
        found = self.recorded_cells().where(
            (F.col("granularity") == granularity) & (F.col("direction") == direction)
            & (F.col("period_start") == F.lit(start)) & (F.col("period_end") == F.lit(end))).limit(1).collect()
        if not found:
            raise LookupError(f"no stored {direction} summary for {granularity} and period [{start}, {end})")
        return self.table().where(
            (F.col("granularity") == granularity) & (F.col("direction") == direction)
            & (F.col("period_start") == F.lit(start)) & (F.col("period_end") == F.lit(end)))

    # ------------------------------------------------------------- writing
    def _cell_path(self, granularity, direction, start, end) -> str:
        return (f"{self.cells_path}/granularity={granularity}/direction={direction}/"
                f"period_start={start}/period_end={end}")

    def write_cells(self, rows: DataFrame, cells: list[tuple[str, str, dt.date, dt.date]],
                    started_at: dt.datetime) -> DataFrame:
        """Replace ``cells`` with ``rows`` (store columns), then append their ledger rows.

        ``cells`` lists every cell built, including those without rows.
        Returns the ledger rows appended.
        """
        from linkgauge.runtime import materialize
        # The new rows are computed once (to scratch); their per-cell counts
        # decide which requested cells came out empty. Until they are written,
        # percentiles travel as one list: rows of so many columns are slow.
        percentiles = S.percentile_columns()
        others = [c for c in STORE_SCHEMA.fieldNames() if c not in percentiles]
        built = materialize(rows.select(*others, F.array(*percentiles).alias("percentiles")), "store-cells")
        stats = {tuple(r[c] for c in CELL_COLS): (r["n"], r["s"]) for r in
                 built.groupBy(*CELL_COLS).agg(F.count(F.lit(1)).alias("n"), F.sum("sample_count").alias("s"))
                 .collect()}
        # Range partitioning on cell and keys: a big cell spreads over several
        # contiguous tasks instead of one, and each task writes few files.
        (built.repartitionByRange(*CELL_COLS, *S.ALL_KEYS).sortWithinPartitions(*CELL_COLS, *S.ALL_KEYS)
         .select(*others, *[F.col("percentiles")[i].alias(c) for i, c in enumerate(percentiles)])
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*CELL_COLS).parquet(self.cells_path))
        empty = self.spark.createDataFrame([], STORE_SCHEMA).drop(*CELL_COLS)
        for cell in cells:
            if cell not in stats and self._exists(self._cell_path(*cell)):
                empty.write.mode("overwrite").parquet(self._cell_path(*cell))
        duration = (dt.datetime.now(dt.timezone.utc) - started_at).total_seconds()
        ledger_rows = [
            (cell[2], cell[3], cell[0], cell[1], int(stats.get(cell, (0, 0))[0]), int(stats.get(cell, (0, 0))[1] or 0),
             fingerprint(cell[1], cell[0]), started_at, float(duration)) for cell in cells]
        ledger = self.spark.createDataFrame(ledger_rows, LEDGER_SCHEMA)
        ledger.write.mode("append").parquet(self.ledger_path)
        return ledger
