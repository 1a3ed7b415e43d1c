"""DuckDB SQL stating what the country score jobs return, used to test them.

The default rule set is read from its nested JSON: use cases, their
requirements with thresholds, and the sources of each requirement, each
level with a weight. Throughput passes above its threshold, latency and loss
below it; equal and NaN fail; a null value, a null pass below it or a zero
total weight make the mean null.
"""

from __future__ import annotations

from linkgauge.plans.summaries_sql import MERGED_COUNTRY_SQL

_RULES = """
cfg AS (SELECT CAST(config AS JSON) AS j FROM rule_configs WHERE scenario = 'baseline'),
u AS (
  SELECT uc, json_extract(j, '$."use cases"."' || uc || '"') AS uj
  FROM cfg, unnest(json_keys(j, '$."use cases"')) AS t(uc)
), r AS (
  SELECT uc, CAST(json_extract_string(uj, '$.w') AS DOUBLE) AS uw, req,
         json_extract(uj, '$."network requirements"."' || req || '"') AS rj
  FROM u, unnest(json_keys(uj, '$."network requirements"')) AS t(req)
), rules AS (
  SELECT uc, uw, req, CAST(json_extract_string(rj, '$.w') AS DOUBLE) AS rw,
         CAST(json_extract_string(rj, '$."threshold min"') AS DOUBLE) AS thr, src,
         CAST(json_extract_string(rj, '$.datasets."' || src || '".w') AS DOUBLE) AS sw
  FROM r, unnest(json_keys(rj, '$.datasets')) AS t(src)
)"""

_COUNTRY_SCORES = f"""
WITH {_RULES},
m AS (
  SELECT period_start, period_end, country_code, sample_count_down, sample_count_up,
         CAST(download_p95 AS DOUBLE) AS download_throughput_mbps, CAST(upload_p95 AS DOUBLE) AS upload_throughput_mbps,
         CAST(latency_p95 AS DOUBLE) AS latency_ms, CAST(loss_p95 AS DOUBLE) AS packet_loss
  FROM ({MERGED_COUNTRY_SQL})
), v AS (
  SELECT m.period_start, m.period_end, m.country_code, rules.*,
         CASE rules.req WHEN 'download_throughput_mbps' THEN m.download_throughput_mbps
                        WHEN 'upload_throughput_mbps' THEN m.upload_throughput_mbps
                        WHEN 'latency_ms' THEN m.latency_ms WHEN 'packet_loss' THEN m.packet_loss END AS val
  FROM m JOIN rules ON rules.req IS NOT NULL
), p AS (
  SELECT *, (src = 'opentest' AND sw > 0) AS used,
         CASE WHEN val IS NULL THEN NULL WHEN isnan(val) THEN 0
              WHEN req IN ('download_throughput_mbps', 'upload_throughput_mbps') THEN CAST(val > thr AS INT)
              ELSE CAST(val < thr AS INT) END AS pass
  FROM v
), a AS (
  SELECT period_start, period_end, country_code, uc, req, ANY_VALUE(uw) AS uw, ANY_VALUE(rw) AS rw,
         CASE WHEN BOOL_OR(used AND pass IS NULL) OR COALESCE(SUM(CASE WHEN used THEN sw END), 0) = 0 THEN NULL
              ELSE SUM(CASE WHEN used THEN sw * pass END) / SUM(CASE WHEN used THEN sw END) END AS agreement
  FROM p GROUP BY period_start, period_end, country_code, uc, req
), c AS (
  SELECT period_start, period_end, country_code, uc, ANY_VALUE(uw) AS uw,
         CASE WHEN BOOL_OR(agreement IS NULL) OR SUM(rw) = 0 THEN NULL
              ELSE SUM(rw * agreement) / SUM(rw) END AS ucs
  FROM a GROUP BY period_start, period_end, country_code, uc
), s AS (
  SELECT period_start, period_end, country_code,
         CASE WHEN BOOL_OR(ucs IS NULL) OR SUM(uw) = 0 THEN NULL ELSE SUM(uw * ucs) / SUM(uw) END AS score
  FROM c GROUP BY period_start, period_end, country_code
)
SELECT m.*, s.score FROM m JOIN s USING (period_start, period_end, country_code)
"""

_METRICS = "download_throughput_mbps, upload_throughput_mbps, latency_ms, packet_loss"

COUNTRY_COMPOSITE_SCORE_SQL = f"""
SELECT period_start, period_end, country_code, {_METRICS}, score FROM ({_COUNTRY_SCORES})
"""

# The scores with alpha-3 code and name; codes the country table lacks drop.
COUNTRY_SCORE_REPORT_SQL = f"""
SELECT x.period_start, x.period_end, x.country_code, c.alpha_3, c.name AS country_name,
       x.sample_count_down, x.sample_count_up, {", ".join("x." + m for m in _METRICS.split(", "))}, x.score
FROM ({_COUNTRY_SCORES}) x JOIN country_codes c ON upper(x.country_code) = c.alpha_2
"""

# Shares of a country's tests that meet all thresholds of a use case; a requirement it lacks is met.
# NaN is told by its text, as isnan() trusts the files' column statistics, which leave NaN out.
USE_CASE_SHARES_SQL = f"""
WITH {_RULES},
t AS (
  SELECT uc, max(thr) FILTER (WHERE req = 'download_throughput_mbps') AS down, max(thr) FILTER (WHERE req = 'upload_throughput_mbps') AS up,
         max(thr) FILTER (WHERE req = 'latency_ms') AS latency, max(thr) FILTER (WHERE req = 'packet_loss') AS loss
  FROM rules GROUP BY uc),
downs AS (
  SELECT date_trunc('month', date) AS month, client.Geo.CountryCode AS country_code, uc, count(*) AS n,
         avg(CAST(CASE WHEN down IS NULL THEN true WHEN CAST(a.MeanThroughputMbps AS VARCHAR) = 'nan' THEN false ELSE a.MeanThroughputMbps > down END AND
                  (latency IS NULL OR a.MinRTT < latency) AND (loss IS NULL OR a.LossRate < loss) AS INT)) AS share
  FROM speed_downloads, t WHERE client.Geo.CountryCode IS NOT NULL AND a.MeanThroughputMbps IS NOT NULL
                            AND a.MinRTT IS NOT NULL AND a.LossRate IS NOT NULL GROUP BY ALL),
ups AS (
  SELECT date_trunc('month', date) AS month, client.Geo.CountryCode AS country_code, uc, count(*) AS n,
         avg(CASE WHEN up IS NULL THEN 1 WHEN CAST(a.MeanThroughputMbps AS VARCHAR) = 'nan' THEN 0 ELSE CAST(a.MeanThroughputMbps > up AS INT) END) AS share
  FROM speed_uploads, t WHERE client.Geo.CountryCode IS NOT NULL AND a.MeanThroughputMbps IS NOT NULL GROUP BY ALL)
SELECT CAST(month AS DATE) AS period_start, country_code, uc AS use_case, d.n AS sample_count_down, u.n AS sample_count_up,
       d.share AS down_share, u.share AS up_share
FROM downs d JOIN ups u USING (month, country_code, uc)
"""
