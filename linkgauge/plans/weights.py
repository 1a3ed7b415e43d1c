"""Jobs over the stored rule sets: importance shares and weight hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkgauge.operators import weights as W
from linkgauge.plans.context import Job


def requirement_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Share of overall importance each requirement carries per rule set."""
    return W.requirement_importance(Job(spark, folder).rules())


def source_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Requirement importance split across sources, with a configured flag."""
    return W.source_importance(Job(spark, folder).rules())


def weight_tree_use_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Root > use case > requirement hierarchy per rule set."""
    return W.weight_tree_use_cases(Job(spark, folder).rules())


def weight_tree_requirements(spark: SparkSession, folder: str) -> DataFrame:
    """Root > requirement > source hierarchy per rule set."""
    return W.weight_tree_requirements(Job(spark, folder).rules())


def weight_tree_full(spark: SparkSession, folder: str) -> DataFrame:
    """Root > use case > requirement > source hierarchy per rule set."""
    return W.weight_tree_full(Job(spark, folder).rules())
