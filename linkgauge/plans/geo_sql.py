"""DuckDB SQL stating what some geography jobs return, used to test them."""

from __future__ import annotations

from linkgauge import schemas as S
from linkgauge.plans.summaries_sql import DOWNLOADS_BY_COUNTRY_SQL, MERGED_CITY_SQL, summary_sql

# Monthly country download counts with alpha-3 code and name; unknown codes drop.
COUNTRY_NAMES_SQL = f"""
SELECT d.period_start, d.period_end, d.country_code, c.alpha_3, c.name AS country_name, d.sample_count
FROM ({DOWNLOADS_BY_COUNTRY_SQL}) d JOIN country_codes c ON upper(d.country_code) = c.alpha_2
"""

_REGION_CODE = ("CASE WHEN contains(subdivision1_iso_code, '-') THEN subdivision1_iso_code "
                "ELSE country_code || '-' || subdivision1_iso_code END AS subdivision_code")


def _weighted(prefixes, weight: str) -> str:
    return ", ".join(f"SUM({c} * {weight}) / SUM({weight}) AS {c}" for c in S.percentile_columns(prefixes))


# Merged cities rolled up to regions (pair first, then aggregate).
REGIONS_FROM_PAIRED_CITIES_SQL = f"""
SELECT period_start, period_end, country_code, subdivision1_iso_code, {_REGION_CODE}, subdivision1_name,
       city_count, sample_count_down, sample_count_up, {", ".join(S.percentile_columns())}
FROM (
  SELECT period_start, period_end, country_code, subdivision1_iso_code, MIN(subdivision1_name) AS subdivision1_name,
         COUNT(*) AS city_count, SUM(sample_count_down) AS sample_count_down, SUM(sample_count_up) AS sample_count_up,
         {_weighted(["download", "latency", "loss"], "sample_count_down")},
         {_weighted(["upload"], "sample_count_up")}
  FROM ({MERGED_CITY_SQL}) WHERE subdivision1_iso_code <> ''
  GROUP BY period_start, period_end, country_code, subdivision1_iso_code
)
"""

# Each direction's cities rolled up to regions, then paired.
REGIONS_FROM_UNPAIRED_CITIES_SQL = f"""
WITH d AS (
  SELECT period_start, period_end, country_code, subdivision1_iso_code, SUM(sample_count) AS sample_count_down,
         {_weighted(["download", "latency", "loss"], "sample_count")}
  FROM ({summary_sql("download", "city")}) WHERE subdivision1_iso_code <> ''
  GROUP BY period_start, period_end, country_code, subdivision1_iso_code
), u AS (
  SELECT period_start, period_end, country_code, subdivision1_iso_code, SUM(sample_count) AS sample_count_up,
         {_weighted(["upload"], "sample_count")}
  FROM ({summary_sql("upload", "city")}) WHERE subdivision1_iso_code <> ''
  GROUP BY period_start, period_end, country_code, subdivision1_iso_code
)
SELECT period_start, period_end, country_code, subdivision1_iso_code, {_REGION_CODE},
       sample_count_down, sample_count_up, {", ".join(S.percentile_columns())}
FROM d JOIN u USING (period_start, period_end, country_code, subdivision1_iso_code)
WHERE sample_count_down <> 0 AND sample_count_up <> 0
"""
