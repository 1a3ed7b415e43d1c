"""Importance shares and weight hierarchies of rule sets.

All of these run over the flattened rule table (one row per scenario, use
case, requirement and source) with window shares, so any number of rule sets
is handled in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Share given to a zero-weight source so that it stays visible in a hierarchy.
ZERO_WEIGHT_SHARE = 0.05


def _share(value: str, *partition: str):
    total = F.sum(value).over(Window.partitionBy(*partition))
    return F.coalesce(F.try_divide(F.col(value), total), F.lit(0.0))


def requirement_weights(rules: DataFrame) -> DataFrame:
    return rules.select("scenario", "use_case", "use_case_weight", "requirement", "requirement_weight").distinct()


def requirement_importance(rules: DataFrame) -> DataFrame:
    """Per scenario and requirement: mean over use cases of the requirement's weight share.

    Use-case weights are ignored; a use case whose requirement weights sum to
    zero contributes 0.
    """
    req = requirement_weights(rules)
    n_uc = F.size(F.collect_set("use_case").over(Window.partitionBy("scenario")))
    shares = req.withColumn("_share", _share("requirement_weight", "scenario", "use_case")).withColumn("_n", n_uc)
    return shares.groupBy("scenario", "requirement").agg(
        F.sum(F.col("_share") / F.col("_n")).alias("importance"))


def source_importance(rules: DataFrame) -> DataFrame:
    """Requirement importance split over sources by normalised source weight.

    One row per scenario, requirement and source over the full grid of the
    scenario's requirements and sources; ``configured`` tells whether the
    source is named under that requirement at all.
    """
    n_uc = F.size(F.collect_set("use_case").over(Window.partitionBy("scenario")))
    req = (requirement_weights(rules).withColumn("_n", n_uc)
           .withColumn("_req_share", _share("requirement_weight", "scenario", "use_case"))
           .select("scenario", "use_case", "requirement", "_n", "_req_share"))
    contrib = (rules.join(req, ["scenario", "use_case", "requirement"])
               .withColumn("_src_share", _share("source_weight", "scenario", "use_case", "requirement")))
    split = contrib.groupBy("scenario", "requirement", "source").agg(
        F.sum(F.col("_req_share") / F.col("_n") * F.col("_src_share")).alias("importance"))
    grid = (rules.select("scenario", "requirement").distinct()
            .join(rules.select("scenario", "source").distinct(), "scenario"))
    return (grid.join(split, ["scenario", "requirement", "source"], "left")
            .select("scenario", "requirement", "source", F.coalesce("importance", F.lit(0.0)).alias("importance"),
                    F.col("importance").isNotNull().alias("configured")))


def weight_tree_use_cases(rules: DataFrame) -> DataFrame:
    """Root > use case > requirement; each node the product of normalised weights on its path."""
    req = requirement_weights(rules)
    uc = req.select("scenario", "use_case", "use_case_weight").distinct() \
        .withColumn("value", _share("use_case_weight", "scenario"))
    level2 = (req.join(uc.select("scenario", "use_case", F.col("value").alias("_uc")), ["scenario", "use_case"])
              .withColumn("value", F.col("_uc") * _share("requirement_weight", "scenario", "use_case")))
    root = rules.select("scenario").distinct().select("scenario", F.lit(0).alias("level"),
                                                      F.lit(None).cast("string").alias("use_case"),
                                                      F.lit(None).cast("string").alias("requirement"),
                                                      F.lit(1.0).alias("value"))
    return root.unionByName(
        uc.select("scenario", F.lit(1).alias("level"), "use_case", F.lit(None).cast("string").alias("requirement"),
                  "value")).unionByName(
        level2.select("scenario", F.lit(2).alias("level"), "use_case", "requirement", "value"))


def weight_tree_full(rules: DataFrame) -> DataFrame:
    """Root > use case > requirement > source over every source of the scenario.

    A source with a non-positive (or missing) weight counts as 0.05 before the
    sources of a requirement are normalised to its value.
    """
    tree = weight_tree_use_cases(rules)
    req_nodes = tree.where("level = 2").select("scenario", "use_case", "requirement", F.col("value").alias("_req"))
    grid = req_nodes.join(rules.select("scenario", "source").distinct(), "scenario")
    weights = rules.select("scenario", "use_case", "requirement", "source", "source_weight")
    src = grid.join(weights, ["scenario", "use_case", "requirement", "source"], "left").withColumn(
        "_w", F.when(F.col("source_weight") > 0, F.col("source_weight")).otherwise(F.lit(ZERO_WEIGHT_SHARE)))
    src = src.withColumn("value", F.col("_req") * _share("_w", "scenario", "use_case", "requirement"))
    return tree.withColumn("source", F.lit(None).cast("string")).unionByName(
        src.select("scenario", F.lit(3).alias("level"), "use_case", "requirement", "source", "value"))


def weight_tree_requirements(rules: DataFrame) -> DataFrame:
    """Root > requirement > source, with zero shares raised to 0.05 of their parent.

    Requirement nodes carry their importance; source nodes their split of it,
    rescaled so that children sum to the parent.
    """
    imp = requirement_importance(rules)
    src = source_importance(rules).withColumnRenamed("importance", "_src")
    joined = src.join(imp, ["scenario", "requirement"])
    raw = F.when(F.col("_src") == 0, F.col("importance") * ZERO_WEIGHT_SHARE).otherwise(F.col("_src"))
    joined = joined.withColumn("_raw", raw)
    joined = joined.withColumn("value", F.coalesce(F.try_divide(
        F.col("_raw") * F.col("importance"), F.sum("_raw").over(Window.partitionBy("scenario", "requirement"))),
        F.col("_raw")))
    root = rules.select("scenario").distinct().select(
        "scenario", F.lit(0).alias("level"), F.lit(None).cast("string").alias("requirement"),
        F.lit(None).cast("string").alias("source"), F.lit(1.0).alias("value"))
    level1 = imp.select("scenario", F.lit(1).alias("level"), "requirement",
                        F.lit(None).cast("string").alias("source"), F.col("importance").alias("value"))
    level2 = joined.select("scenario", F.lit(2).alias("level"), "requirement", "source", "value")
    return root.unionByName(level1).unionByName(level2)
