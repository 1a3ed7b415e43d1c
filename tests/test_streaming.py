"""The monthly country stream resumes after a stop and ends equal to the batch job."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from table_compare import canonical
from linkgauge.operators.summarize import summarize
from linkgauge.sources.tables import flatten_tests, read_table
from linkgauge.streaming import MonthlyCountrySummaryStream


def test_stream_resumes_and_matches_batch(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="run-stream-test-", dir="/tmp")
    raw = read_table(spark, odd_dir, "speed_downloads")
    cut = raw.select(F.percentile_approx(F.col("ingest_time").cast("double"), 0.5).alias("m")).first()["m"]
    early = raw.where(F.col("ingest_time").cast("double") < cut)
    late = raw.where(F.col("ingest_time").cast("double") >= cut)
    early.write.parquet(os.path.join(work, "in", "arrival-000"))

    glob = os.path.join(work, "in", "arrival-*", "*.parquet")
    state = os.path.join(work, "state")
    MonthlyCountrySummaryStream(spark, glob, state, files_per_batch=2).run_available()

    # A new job over the same state picks up only the files that arrived since.
    late.write.parquet(os.path.join(work, "in", "arrival-001"))
    job = MonthlyCountrySummaryStream(spark, glob, state, files_per_batch=2)
    job.run_available()
    first = canonical(job.result().collect())

    want = summarize(flatten_tests(raw, "download"), "download", "country")
    assert first == canonical(want.collect())

    # Nothing new: a rerun changes nothing and counts no row twice.
    job.run_available()
    assert canonical(job.result().collect()) == first
