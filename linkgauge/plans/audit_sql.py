"""DuckDB SQL stating what some audit jobs return, used to test them."""

PATH_REGEX = r"^cache/v1/(\d{8}T\d{6}Z)/(\d{8}T\d{6}Z)/([a-z0-9_]+)/(data\.parquet|stats\.json)$"

FILE_INVENTORY_SQL = f"""
SELECT path,
       CAST(strptime(substr(regexp_extract(path, '{PATH_REGEX}', 1), 1, 8), '%Y%m%d') AS DATE) AS period_start,
       CAST(strptime(substr(regexp_extract(path, '{PATH_REGEX}', 2), 1, 8), '%Y%m%d') AS DATE) AS period_end,
       regexp_extract(path, '{PATH_REGEX}', 3) AS dataset,
       regexp_extract(path, '{PATH_REGEX}', 4) AS filename,
       size, sha256
FROM local_files WHERE regexp_matches(path, '{PATH_REGEX}')
"""

MANIFEST_DIFF_SQL = f"""
WITH l AS ({FILE_INVENTORY_SQL})
SELECT COALESCE(m.path, l.path) AS path, m.url, m.sha256 AS remote_sha256, l.sha256 AS local_sha256,
       CASE WHEN l.path IS NULL THEN 'only_remote' WHEN m.path IS NULL THEN 'only_local'
            WHEN m.sha256 <> l.sha256 THEN 'sha256_mismatch' ELSE 'matching' END AS state,
       CASE WHEN l.path IS NULL THEN 'D' WHEN m.path IS NULL THEN 'A'
            WHEN m.sha256 <> l.sha256 THEN 'M' ELSE ' ' END AS status
FROM manifest_files m FULL OUTER JOIN l ON m.path = l.path
"""

FIELD_FILL_RATES_SQL = """
WITH t AS (
  SELECT 'download' AS direction, * FROM speed_downloads UNION ALL SELECT 'upload' AS direction, * FROM speed_uploads
), f AS (
  SELECT direction, COUNT(*) AS total,
         COUNT(client.Geo.CountryCode) AS country_code, COUNT(client.Geo.Subdivision1ISOCode) AS subdivision1_iso_code,
         COUNT(client.Geo.Subdivision1Name) AS subdivision1_name, COUNT(client.Geo.city) AS city,
         COUNT(client.Network.ASNumber) AS asn, COUNT(client.Network.ASName) AS as_name
  FROM t GROUP BY direction
)
SELECT direction, field, CAST(filled AS BIGINT) AS filled, CAST(total AS BIGINT) AS total,
       filled / total AS rate
FROM f UNPIVOT (filled FOR field IN (country_code, subdivision1_iso_code, subdivision1_name, city, asn, as_name))
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH t AS (
  SELECT 'download' AS direction, date, ingest_time FROM speed_downloads
  UNION ALL SELECT 'upload' AS direction, date, ingest_time FROM speed_uploads
), l AS (
  SELECT direction, CAST(date_trunc('month', date) AS DATE) AS period_start,
         CAST(floor((epoch(ingest_time) - epoch(CAST(date AS TIMESTAMP))) / 86400) AS BIGINT) AS lag
  FROM t WHERE date IS NOT NULL
)
SELECT period_start, CAST(period_start + INTERVAL 1 MONTH AS DATE) AS period_end, direction,
       COUNT(*) AS tests,
       COUNT(*) FILTER (WHERE lag <= 0) AS on_time,
       COUNT(*) FILTER (WHERE lag BETWEEN 1 AND 7) AS lag_1_7,
       COUNT(*) FILTER (WHERE lag BETWEEN 8 AND 30) AS lag_8_30,
       COUNT(*) FILTER (WHERE lag BETWEEN 31 AND 60) AS lag_31_60,
       COUNT(*) FILTER (WHERE lag > 60) AS lag_over_60,
       COUNT(*) FILTER (WHERE lag IS NULL) AS unknown_arrival,
       COUNT(*) FILTER (WHERE lag >= 1) / COUNT(*) AS late_share,
       MAX(lag) AS max_lag_days
FROM l GROUP BY period_start, direction
"""

GAZETTEER_KEYS_SQL = """
SELECT upper(iso2) AS country, lower(COALESCE(admin_name, '')) AS region, lower(city) AS city,
       arg_max(lat, ordinal) AS lat, arg_max(lng, ordinal) AS lng,
       MIN(ordinal) AS first_ordinal, MAX(ordinal) AS last_ordinal
FROM gazetteer
WHERE city IS NOT NULL AND iso2 IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
GROUP BY 1, 2, 3
"""

# Every manifest row with its path parsed (the tables hold only version 0).
MANIFEST_ROWS_SQL = f"""
SELECT path,
       CAST(strptime(substr(regexp_extract(path, '{PATH_REGEX}', 1), 1, 8), '%Y%m%d') AS DATE) AS period_start,
       CAST(strptime(substr(regexp_extract(path, '{PATH_REGEX}', 2), 1, 8), '%Y%m%d') AS DATE) AS period_end,
       regexp_extract(path, '{PATH_REGEX}', 3) AS dataset,
       regexp_extract(path, '{PATH_REGEX}', 4) AS filename,
       sha256, url
FROM manifest_files
"""

# Latest build of each cell against the newest definition of its granularity and direction.
OUTDATED_CELLS_SQL = """
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY period_start, period_end, granularity, direction
                               ORDER BY started_at DESC, build_id DESC) AS age FROM build_ledger),
current AS (
  SELECT granularity, direction, fingerprint AS current_fingerprint FROM summary_definitions
  QUALIFY row_number() OVER (PARTITION BY granularity, direction ORDER BY revision DESC) = 1)
SELECT period_start, period_end, granularity, direction, fingerprint AS stored_fingerprint, current_fingerprint,
       CAST(started_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_built_at
FROM latest JOIN current USING (granularity, direction)
WHERE age = 1 AND fingerprint IS DISTINCT FROM current_fingerprint
"""

# Files of every valid request, looked up on both sides by path.
REQUESTED_FILES_SQL = """
WITH cells AS (
  SELECT DISTINCT period_start, period_end, granularity, direction
  FROM backfill_matrix, (VALUES ('download'), ('upload')) d(direction)
  WHERE period_start < period_end
    AND granularity IN ('country', 'country_asn', 'subdivision1', 'subdivision1_asn', 'city', 'city_asn')),
files AS (
  SELECT *, 'cache/v1/' || strftime(period_start, '%Y%m%dT000000Z') || '/' || strftime(period_end, '%Y%m%dT000000Z') || '/'
    || direction || 's_by_country' || CASE WHEN granularity = 'country' THEN '' ELSE '_' || replace(granularity, 'country_', '') END
    || '/' || filename AS path
  FROM cells, (VALUES ('data.parquet'), ('stats.json')) f(filename))
SELECT f.path, period_start, period_end, granularity, direction, filename,
       CASE WHEN m.path IS NULL AND l.path IS NULL THEN 'missing' WHEN l.path IS NULL THEN 'only_remote'
            WHEN m.path IS NULL THEN 'only_local' WHEN m.sha256 <> l.sha256 THEN 'sha256_mismatch' ELSE 'matching' END AS state,
       m.url
FROM files f LEFT JOIN manifest_files m ON f.path = m.path LEFT JOIN local_files l ON f.path = l.path
"""

# Expected size of requested cells that have never been built, from the latest build of each other cell.
CELL_SIZES_SQL = """
WITH latest AS (
  SELECT * FROM build_ledger WHERE period_start < period_end
  QUALIFY row_number() OVER (PARTITION BY period_start, period_end, granularity, direction
                             ORDER BY started_at DESC NULLS LAST, build_id DESC NULLS LAST) = 1),
rates AS (
  SELECT granularity, direction, count(*) AS cells, avg(row_count) AS rows, sum(sample_total) / sum(period_end - period_start) AS daily
  FROM latest GROUP BY granularity, direction),
wanted AS (
  SELECT DISTINCT period_start, period_end, granularity, direction
  FROM backfill_matrix, (VALUES ('download'), ('upload')) AS d(direction)
  WHERE period_start < period_end
    AND granularity IN ('country', 'country_asn', 'subdivision1', 'subdivision1_asn', 'city', 'city_asn'))
SELECT w.period_start, w.period_end, w.granularity, w.direction, coalesce(r.cells, 0) AS earlier_cells, r.rows AS expected_rows,
       r.daily * (w.period_end - w.period_start) AS expected_tests
FROM wanted w LEFT JOIN rates r USING (granularity, direction)
WHERE NOT EXISTS (SELECT 1 FROM build_ledger b WHERE b.period_start = w.period_start AND b.period_end = w.period_end
                  AND b.granularity = w.granularity AND b.direction = w.direction)
"""
