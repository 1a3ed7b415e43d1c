"""DuckDB SQL that states what the network directory returns."""

# Names of each country and network number by number of tests, the preferred one apart.
NETWORK_NAMES_SQL = """
WITH tests AS (
  SELECT client.Geo.CountryCode AS country_code, client.Network.ASNumber AS asn, client.Network.ASName AS as_name, date, 1 AS down
  FROM speed_downloads
  UNION ALL
  SELECT client.Geo.CountryCode, client.Network.ASNumber, client.Network.ASName, date, 0 FROM speed_uploads),
counted AS (
  SELECT country_code, asn, as_name, count(*) AS n, sum(down) AS down, min(date) AS first, max(date) AS last
  FROM tests WHERE country_code IS NOT NULL AND asn IS NOT NULL AND as_name IS NOT NULL GROUP BY country_code, asn, as_name),
names AS (
  SELECT *, row_number() OVER (PARTITION BY country_code, asn ORDER BY n DESC, as_name) AS place FROM counted)
SELECT country_code, asn, max(as_name) FILTER (WHERE place = 1) AS as_name,
       coalesce(list(as_name ORDER BY as_name) FILTER (WHERE place > 1), []) AS other_names,
       CAST(sum(down) AS BIGINT) AS tests_down, CAST(sum(n - down) AS BIGINT) AS tests_up,
       CAST(date_trunc('month', min(first)) AS DATE) AS first_month, CAST(date_trunc('month', max(last)) AS DATE) AS last_month
FROM names GROUP BY country_code, asn
"""
