"""Jobs compared with the DuckDB SQL that states what they return.

Each job runs on Spark over a whole table folder; the same folder is
registered in DuckDB and the SQL's rows must equal the job's rows.
"""

from __future__ import annotations

import pytest
from table_compare import assert_same_rows, canonical, duckdb_over

from linkgauge.plans import audit, audit_sql, geo, geo_sql, scores, scores_sql, summaries, summaries_sql, trends, trends_sql

CASES = {
    "downloads_by_country": (summaries.downloads_by_country, summaries_sql.DOWNLOADS_BY_COUNTRY_SQL),
    "downloads_by_country_asn": (summaries.downloads_by_country_asn, summaries_sql.DOWNLOADS_BY_COUNTRY_ASN_SQL),
    "downloads_by_subdivision": (summaries.downloads_by_subdivision, summaries_sql.DOWNLOADS_BY_SUBDIVISION_SQL),
    "downloads_by_subdivision_asn": (summaries.downloads_by_subdivision_asn,
                                     summaries_sql.DOWNLOADS_BY_SUBDIVISION_ASN_SQL),
    "downloads_by_city": (summaries.downloads_by_city, summaries_sql.DOWNLOADS_BY_CITY_SQL),
    "downloads_by_city_asn": (summaries.downloads_by_city_asn, summaries_sql.DOWNLOADS_BY_CITY_ASN_SQL),
    "uploads_by_country": (summaries.uploads_by_country, summaries_sql.UPLOADS_BY_COUNTRY_SQL),
    "uploads_by_country_asn": (summaries.uploads_by_country_asn, summaries_sql.UPLOADS_BY_COUNTRY_ASN_SQL),
    "uploads_by_subdivision": (summaries.uploads_by_subdivision, summaries_sql.UPLOADS_BY_SUBDIVISION_SQL),
    "uploads_by_subdivision_asn": (summaries.uploads_by_subdivision_asn,
                                   summaries_sql.UPLOADS_BY_SUBDIVISION_ASN_SQL),
    "uploads_by_city": (summaries.uploads_by_city, summaries_sql.UPLOADS_BY_CITY_SQL),
    "uploads_by_city_asn": (summaries.uploads_by_city_asn, summaries_sql.UPLOADS_BY_CITY_ASN_SQL),
    "merged_city_asn": (summaries.merge_directions_city_asn, summaries_sql.MERGED_CITY_ASN_SQL),
    "city_groups_with_100_tests": (summaries.min_sample_filter_city, summaries_sql.CITY_GROUPS_WITH_100_TESTS_SQL),
    "file_inventory": (audit.file_inventory, audit_sql.FILE_INVENTORY_SQL),
    "manifest_diff": (audit.manifest_diff, audit_sql.MANIFEST_DIFF_SQL),
    "field_fill_rates": (audit.field_fill_rates, audit_sql.FIELD_FILL_RATES_SQL),
    "late_arrival_profile": (audit.late_arrival_profile, audit_sql.LATE_ARRIVAL_PROFILE_SQL),
    "gazetteer_keys": (geo.gazetteer_load, audit_sql.GAZETTEER_KEYS_SQL),
    "march_tests": (summaries.period_filter_march, summaries_sql.MARCH_TESTS_SQL),
    "complete_city_asn_tests": (summaries.complete_rows_city_asn, summaries_sql.COMPLETE_CITY_ASN_TESTS_SQL),
    "country_percentile_rows": (summaries.percentile_table_country, summaries_sql.COUNTRY_PERCENTILE_ROWS_SQL),
    "city_metrics_at_p95": (summaries.percentile_slice_city, summaries_sql.CITY_METRICS_AT_P95_SQL),
    "march_city_asn_in_key_order": (summaries.summary_sorted, summaries_sql.MARCH_CITY_ASN_IN_KEY_ORDER_SQL),
    "country_names": (geo.country_enrich, geo_sql.COUNTRY_NAMES_SQL),
    "regions_from_paired_cities": (geo.subdivision_rollup, geo_sql.REGIONS_FROM_PAIRED_CITIES_SQL),
    "regions_from_unpaired_cities": (geo.subdivision_rollup_unpaired, geo_sql.REGIONS_FROM_UNPAIRED_CITIES_SQL),
    "outdated_cells": (audit.stale_definition_cells, audit_sql.OUTDATED_CELLS_SQL),
    "requested_files": (audit.request_coverage, audit_sql.REQUESTED_FILES_SQL),
    "network_names": (trends.network_directory, trends_sql.NETWORK_NAMES_SQL),
    "manifest_rows": (audit.manifest_table, audit_sql.MANIFEST_ROWS_SQL),
    "country_composite_score": (scores.composite_score, scores_sql.COUNTRY_COMPOSITE_SCORE_SQL),
    "country_score_report": (scores.country_score_report, scores_sql.COUNTRY_SCORE_REPORT_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, data_root, folder_name, name):
    import os
    folder = os.path.join(data_root, folder_name)
    job, sql = CASES[name]
    got = job(spark, folder)
    rel = duckdb_over(folder).sql(sql)
    assert got.columns == rel.columns
    assert_same_rows(got.collect(), rel.fetchall())


@pytest.mark.parametrize("direction,granularity,sql", [
    ("download", "country", summaries_sql.DOWNLOADS_BY_COUNTRY_SQL),
    ("upload", "city", summaries_sql.UPLOADS_BY_CITY_SQL),
])
def test_two_pass_route_equals_sql(spark, small_dir, direction, granularity, sql):
    """Groups above 20 tests take the bracket route; the result must not change."""
    from linkgauge.operators.summarize import summarize
    from linkgauge.sources.tables import TableSource
    got = summarize(TableSource(spark, small_dir).measurements(direction), direction, granularity,
                    small_group_rows=20)
    rel = duckdb_over(small_dir).sql(sql)
    assert canonical(got.collect()) == canonical(rel.fetchall())
