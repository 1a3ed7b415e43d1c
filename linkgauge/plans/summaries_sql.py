"""DuckDB SQL stating what the summary jobs return, used to test them.

Tables are registered as views under their own names. Percentiles are
nearest rank over values sorted ascending with NaN last: the value at
1-based position ceil(q * n / 100).
"""

from __future__ import annotations

from linkgauge import schemas as S

_FIELDS = {
    "country_code": "client.Geo.CountryCode",
    "subdivision1_iso_code": "client.Geo.Subdivision1ISOCode",
    "subdivision1_name": "client.Geo.Subdivision1Name",
    "city": "client.Geo.city",
    "asn": "client.Network.ASNumber",
    "as_name": "client.Network.ASName",
}
_METRIC_SOURCE = {"throughput_mbps": "a.MeanThroughputMbps", "min_rtt_ms": "a.MinRTT", "loss_rate": "a.LossRate"}


def summary_sql(direction: str, granularity: str) -> str:
    keys = list(S.check_granularity(granularity))
    metrics = S.direction_metrics(direction)
    table = "speed_downloads" if direction == "download" else "speed_uploads"
    cols = list(dict.fromkeys(m.column for m in metrics))
    select_keys = ", ".join(f"{_FIELDS[k]} AS {k}" for k in keys)
    select_metrics = ", ".join(f"{_METRIC_SOURCE[c]} AS {c}" for c in cols)
    not_null = " AND ".join(f"{_FIELDS[k]} IS NOT NULL" for k in keys) + " AND " + " AND ".join(
        f"{_METRIC_SOURCE[c]} IS NOT NULL" for c in cols)
    lists = ", ".join(f"list({c} ORDER BY {c} ASC) AS l_{c}" for c in cols)
    picks = ", ".join(
        f"l_{m.column}[CAST((n * {m.raw_percentile(lab)} + 99) // 100 AS BIGINT)] AS {m.prefix}_p{lab}"
        for m in metrics for lab in S.LABELS)
    key_list = ", ".join(keys)
    return f"""
WITH kept AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS period_start,
         CAST(date_trunc('month', date) + INTERVAL 1 MONTH AS DATE) AS period_end,
         {select_keys}, {select_metrics}
  FROM {table}
  WHERE {not_null}
), grouped AS (
  SELECT period_start, period_end, {key_list}, COUNT(*) AS n, {lists}
  FROM kept GROUP BY period_start, period_end, {key_list}
)
SELECT period_start, period_end, {key_list}, CAST(n AS BIGINT) AS sample_count, {picks}
FROM grouped
"""


DOWNLOADS_BY_COUNTRY_SQL = summary_sql("download", "country")
DOWNLOADS_BY_COUNTRY_ASN_SQL = summary_sql("download", "country_asn")
DOWNLOADS_BY_SUBDIVISION_SQL = summary_sql("download", "subdivision1")
DOWNLOADS_BY_SUBDIVISION_ASN_SQL = summary_sql("download", "subdivision1_asn")
DOWNLOADS_BY_CITY_SQL = summary_sql("download", "city")
DOWNLOADS_BY_CITY_ASN_SQL = summary_sql("download", "city_asn")
UPLOADS_BY_COUNTRY_SQL = summary_sql("upload", "country")
UPLOADS_BY_COUNTRY_ASN_SQL = summary_sql("upload", "country_asn")
UPLOADS_BY_SUBDIVISION_SQL = summary_sql("upload", "subdivision1")
UPLOADS_BY_SUBDIVISION_ASN_SQL = summary_sql("upload", "subdivision1_asn")
UPLOADS_BY_CITY_SQL = summary_sql("upload", "city")
UPLOADS_BY_CITY_ASN_SQL = summary_sql("upload", "city_asn")

_CITY_ASN = ", ".join(S.GRANULARITY_KEYS["city_asn"])
MERGED_CITY_ASN_SQL = f"""
WITH d AS ({DOWNLOADS_BY_CITY_ASN_SQL}), u AS ({UPLOADS_BY_CITY_ASN_SQL})
SELECT d.period_start, d.period_end, {", ".join("d." + k for k in S.GRANULARITY_KEYS["city_asn"])},
       d.sample_count AS sample_count_down, u.sample_count AS sample_count_up,
       {", ".join(f"d.{c}" for c in S.percentile_columns(["download"]))},
       {", ".join(f"u.{c}" for c in S.percentile_columns(["upload"]))},
       {", ".join(f"d.{c}" for c in S.percentile_columns(["latency", "loss"]))}
FROM d JOIN u USING (period_start, period_end, {_CITY_ASN})
"""

CITY_GROUPS_WITH_100_TESTS_SQL = f"""
SELECT period_start, period_end, {", ".join(S.GRANULARITY_KEYS["city"])}, sample_count
FROM ({DOWNLOADS_BY_CITY_SQL}) WHERE sample_count >= 100
"""

_FLAT_DOWNLOAD = ", ".join(f"{src} AS {name}" for name, src in _FIELDS.items()) + \
    ", a.MeanThroughputMbps AS throughput_mbps, a.MinRTT AS min_rtt_ms, a.LossRate AS loss_rate"
_FLAT_UPLOAD = ", ".join(f"{src} AS {name}" for name, src in _FIELDS.items()) + \
    ", a.MeanThroughputMbps AS throughput_mbps, CAST(NULL AS DOUBLE) AS min_rtt_ms, CAST(NULL AS DOUBLE) AS loss_rate"

# Download tests of March 2025, flattened.
MARCH_TESTS_SQL = f"""
SELECT id, date, {_FLAT_DOWNLOAD}
FROM speed_downloads WHERE date >= DATE '2025-03-01' AND date < DATE '2025-04-01'
"""

# Tests of both directions complete for the city and network granularity.
_CITY_ASN_PRESENT = " AND ".join(f"{_FIELDS[k]} IS NOT NULL" for k in S.GRANULARITY_KEYS["city_asn"])
COMPLETE_CITY_ASN_TESTS_SQL = f"""
SELECT id, date, 'download' AS direction, {_FLAT_DOWNLOAD} FROM speed_downloads
WHERE {_CITY_ASN_PRESENT} AND a.MeanThroughputMbps IS NOT NULL AND a.MinRTT IS NOT NULL AND a.LossRate IS NOT NULL
UNION ALL
SELECT id, date, 'upload' AS direction, {_FLAT_UPLOAD} FROM speed_uploads
WHERE {_CITY_ASN_PRESENT} AND a.MeanThroughputMbps IS NOT NULL
"""

_METRIC_NAMES = {"download": "download_throughput_mbps", "upload": "upload_throughput_mbps",
                 "latency": "latency_ms", "loss": "packet_loss"}


def _merged_sql(granularity: str) -> str:
    keys = S.GRANULARITY_KEYS[granularity]
    down, up = summary_sql("download", granularity), summary_sql("upload", granularity)
    return f"""
SELECT d.period_start, d.period_end, {", ".join("d." + k for k in keys)},
       d.sample_count AS sample_count_down, u.sample_count AS sample_count_up,
       {", ".join(f"d.{c}" for c in S.percentile_columns(["download"]))},
       {", ".join(f"u.{c}" for c in S.percentile_columns(["upload"]))},
       {", ".join(f"d.{c}" for c in S.percentile_columns(["latency", "loss"]))}
FROM ({down}) d JOIN ({up}) u USING (period_start, period_end, {", ".join(keys)})
"""


MERGED_COUNTRY_SQL = _merged_sql("country")
MERGED_CITY_SQL = _merged_sql("city")

# Nine rows per country and month, one per percentile label, four metrics each.
COUNTRY_PERCENTILE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT period_start, period_end, country_code, {lab} AS percentile, "
    + ", ".join(f"CAST({p}_p{lab} AS DOUBLE) AS {name}" for p, name in _METRIC_NAMES.items())
    + f" FROM ({MERGED_COUNTRY_SQL})" for lab in S.LABELS)

# The four scoring metrics of every merged city at the 95th label.
CITY_METRICS_AT_P95_SQL = f"""
SELECT period_start, period_end, {", ".join(S.GRANULARITY_KEYS["city"])},
       {", ".join(f"CAST({p}_p95 AS DOUBLE) AS {name}" for p, name in _METRIC_NAMES.items())}
FROM ({MERGED_CITY_SQL})
"""

# March 2025 city and network download summary in key order, with positions.
_CITY_ASN_ORDER = ", ".join(S.GRANULARITY_KEYS["city_asn"])
MARCH_CITY_ASN_IN_KEY_ORDER_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY {_CITY_ASN_ORDER}) AS BIGINT) AS position, {_CITY_ASN_ORDER},
       sample_count, {", ".join(S.percentile_columns(["download", "latency", "loss"]))}
FROM ({DOWNLOADS_BY_CITY_ASN_SQL}) WHERE period_start = DATE '2025-03-01'
"""
