"""Import of a small published folder that the test writes."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linkgauge.sources.published import import_summaries

PLACE = "cache/v1/20250301T000000Z/20250401T000000Z/{}/data.parquet"


def test_only_matching_files_give_rows(spark, tmp_path):
    tables = {"downloads_by_country": pa.table({"country_code": ["US", "NA"], "sample_count": [3, 1], "download_p50": [1.5, float("nan")]}),
              "uploads_by_country_asn": pa.table({"country_code": ["US"], "asn": [1 << 33], "as_name": ["x"], "sample_count": [2]}),
              "uploads_by_country": pa.table({"country_code": ["US"], "sample_count": [9]}), "downloads_by_country_city": pa.table({})}
    files = {}
    for name, table in tables.items():
        file = tmp_path / "store" / PLACE.format(name)
        file.parent.mkdir(parents=True)
        pq.write_table(table, file)
        files[PLACE.format(name)] = {"sha256": hashlib.sha256(file.read_bytes()).hexdigest(), "url": "u"}
    files[PLACE.format("uploads_by_country")]["sha256"] = "00"
    files[PLACE.format("uploads_by_country_city")] = {"sha256": "00", "url": "u"}
    manifest = tmp_path / "manifest.json"
    manifest.write_text(json.dumps({"v": 0, "files": files}, indent=1))
    rows, problems = import_summaries(spark, str(tmp_path / "store"), str(manifest))
    assert {(r.granularity, r.direction, r.country_code, r.asn, r.sample_count, str(r.download_p50), r.period_end) for r in rows.collect()} == {
        ("country", "download", "US", None, 3, "1.5", dt.date(2025, 4, 1)), ("country", "download", "NA", None, 1, "nan", dt.date(2025, 4, 1)),
        ("country_asn", "upload", "US", 1 << 33, 2, "None", dt.date(2025, 4, 1))}
    assert {tuple(r) for r in problems.collect()} == {(PLACE.format("uploads_by_country"), "sha256_mismatch"),
                                                      (PLACE.format("uploads_by_country_city"), "absent")}
    manifest.write_text(json.dumps({"v": 1, "files": files}))
    with pytest.raises(ValueError, match="version"):
        import_summaries(spark, str(tmp_path / "store"), str(manifest))
