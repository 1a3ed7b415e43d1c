"""Landing of delivered speed tests in one measurements table, each test once.

A test delivered twice is an exact copy, however far apart the copies arrive. So
a micro-batch is compared only with the stored tests of the months it touches, and
no state grows with the age of the stream. Its rows go to partitions named after
the batch: a batch that runs again after a stop replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgauge import schemas as S
from linkgauge.runtime import scratch_path
from linkgauge.sources.tables import RAW_TABLE, flatten_tests

LAYOUT = ["direction", "month", "batch"]
NEEDED = {"download": ("country_code", "throughput_mbps", "min_rtt_ms", "loss_rate"), "upload": ("country_code", "throughput_mbps")}
"""Fields without which a test is of no use to the country summaries."""


def missing_fields(direction: str) -> Column:
    """Comma-separated names of the needed fields that a test lacks; null if it has all."""
    names = F.concat_ws(",", *(F.when(F.col(c).isNull(), c) for c in NEEDED[S.check_direction(direction)]))
    return F.when(names != "", names)


class MeasurementIngest:
    """Accepted tests in ``accepted`` and incomplete ones in ``quarantine`` below ``store``, by direction and month."""

    def __init__(self, spark: SparkSession, store: str, files_per_batch: int = 100):
        self.spark, self.files_per_batch = spark, files_per_batch
        self.store = store.rstrip("/")
        self.tables = {True: f"{self.store}/accepted", False: f"{self.store}/quarantine"}
        kinds = {"date": T.DateType(), "ingest_time": T.TimestampType(), "throughput_mbps": T.DoubleType(),
                 "min_rtt_ms": T.DoubleType(), "loss_rate": T.DoubleType(), "month": T.DateType(), "batch": T.LongType(), **S.KEY_TYPES}
        names = ["id", "date", "ingest_time", *S.ALL_KEYS, "throughput_mbps", "min_rtt_ms", "loss_rate", "missing", *LAYOUT]
        self.schema = T.StructType([T.StructField(n, kinds.get(n, T.StringType())) for n in names])
        for path in self.tables.values():
            spark.createDataFrame([], self.schema).write.mode("ignore").partitionBy(*LAYOUT).parquet(path)

    def rows(self, accepted: bool) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.tables[accepted])

    def land(self, batch: DataFrame, batch_id: int, direction: str) -> None:
        """Store the tests of a raw ``batch`` that no other batch has stored."""
        tests = flatten_tests(batch, direction, keep=("id", "date", "ingest_time")).dropDuplicates(["id"]).withColumn(
            "missing", missing_fields(direction)).withColumn("month", F.trunc("date", "month")).withColumn("batch", F.lit(batch_id).cast("long"))
        tests = tests.persist()
        try:
            months = [r["month"] for r in tests.select("month").distinct().collect()]
            for accepted, path in self.tables.items():
                mine = tests.where(F.col("missing").isNull() == accepted)
                known = self.rows(accepted).where((F.col("direction") == direction) & F.col("month").isin(*months)
                                                  & (F.col("batch") != batch_id)).select("id")
                (mine.join(known, "id", "left_anti").select(*self.schema.names).write.mode("overwrite")
                 .option("partitionOverwriteMode", "dynamic").partitionBy(*LAYOUT).parquet(path))
        finally:
            tests.unpersist()

    def run_available(self, source: str, direction: str) -> None:
        """Land every file of ``source`` (a folder or a glob) that is there now and was not landed yet."""
        stream = self.spark.readStream.schema(S.RAW_TEST_SCHEMA).option("maxFilesPerTrigger", self.files_per_batch).parquet(source)
        (stream.writeStream.foreachBatch(lambda batch, batch_id: self.land(batch, batch_id, direction))
         .option("checkpointLocation", f"{self.store}/progress-{direction}").trigger(availableNow=True).start().awaitTermination())

    def result(self) -> DataFrame:
        """All landed tests, with ``accepted`` and the fields that are ``missing``."""
        both = self.rows(True).withColumn("accepted", F.lit(True)).union(self.rows(False).withColumn("accepted", F.lit(False)))
        return both.select("id", "direction", "date", "ingest_time", *S.ALL_KEYS, "throughput_mbps", "min_rtt_ms", "loss_rate",
                           "accepted", "missing")


def measurement_ingest_stream(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Both test tables, read as streams, in one measurements table; ``store`` keeps it for later runs."""
    ingest = MeasurementIngest(spark, store or scratch_path(spark, "measurements"))
    for direction, name in RAW_TABLE.items():
        ingest.run_available(f"{folder}/{name}.parquet*", direction)
    return ingest.result()
