"""Monthly country download summaries maintained from a stream of tests.

Tests arrive as files in a folder, in ingest order, and may be up to months
late. Nearest-rank percentiles cannot be updated from partial aggregates, so
each micro-batch

1. appends its own rows to a staging table partitioned by month, under a
   folder named after the batch id (a replayed batch overwrites its own folder,
   so a restart never counts a row twice), and
2. recomputes, from the staging table, only the months the batch touched, and
   replaces those months in the output table (dynamic partition overwrite).

No row is dropped for being late: a late row simply touches an older month,
which is rebuilt. The stream's checkpoint records committed offsets, so after
a stop the query resumes from the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgauge import schemas as S
from linkgauge.operators.summarize import summarize
from linkgauge.sources.tables import flatten_tests

STAGED_COLS = ["id", "date", "ingest_time", "client", "a"]
STAGED_SCHEMA = T.StructType([f for f in S.RAW_TEST_SCHEMA.fields if f.name in STAGED_COLS]
                             + [T.StructField("batch", T.LongType()), T.StructField("month", T.DateType())])


class MonthlyCountrySummaryStream:
    """Wires a file stream of raw download tests to a month-partitioned summary table."""

    def __init__(self, spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = 1):
        self.spark = spark
        self.source_dir = source_dir
        self.files_per_batch = files_per_batch
        self.staging = f"{state_dir.rstrip('/')}/staging"
        self.output = f"{state_dir.rstrip('/')}/summary"
        self.checkpoint = f"{state_dir.rstrip('/')}/checkpoint"

    def _stream(self) -> DataFrame:
        return (self.spark.readStream.schema(S.RAW_TEST_SCHEMA).option("maxFilesPerTrigger", self.files_per_batch)
                .parquet(self.source_dir))

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*STAGED_COLS).withColumn("month", F.trunc("date", "month"))
        (rows.write.mode("overwrite").partitionBy("month")
         .parquet(f"{self.staging}/batch={batch_id}"))
        touched = [r["month"] for r in rows.select("month").distinct().collect()]
        if not touched:
            return
        staged = (self.spark.read.schema(STAGED_SCHEMA).parquet(self.staging)
                  .where(F.col("month").isin(*touched)))
        summary = summarize(flatten_tests(staged, "download"), "download", "country")
        (summary.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("period_start").parquet(self.output))

    def run_available(self) -> None:
        """Process every file present now, then stop (resumable).

        ``source_dir`` may be a folder or a glob of files; files are taken
        oldest first, ``files_per_batch`` per micro-batch.
        """
        query = (self._stream().writeStream.foreachBatch(self._process)
                 .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()

    def result(self) -> DataFrame:
        schema = S.summary_schema("country", "download")
        out = self.spark.read.schema(schema).parquet(self.output)
        return out.select(*schema.fieldNames())
