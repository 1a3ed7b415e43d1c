"""Structured Streaming jobs."""

from linkgauge.streaming.monthly import MonthlyCountrySummaryStream

__all__ = ["MonthlyCountrySummaryStream"]
