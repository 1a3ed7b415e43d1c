"""Readers for raw speed tests and the small lookup tables."""

from linkgauge.sources.tables import TableSource, measurement_scan, read_table

__all__ = ["TableSource", "measurement_scan", "read_table"]
