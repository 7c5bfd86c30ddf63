"""The reporting tree: every employee's chain of managers and everyone below them, at any depth.

Each round doubles the part of all chains that is known, so a chain of a thousand managers takes ten
rounds of joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import clean_staff


def first_steps(links: DataFrame, with_path: bool = True) -> DataFrame:
    """Chains of one employee each. ``up`` is the next one above, null at the end of the chain.

    ``below`` counts the employees known to report here, at any depth, with the employee; ``lowest`` is the
    smallest id on the known part of the chain.
    """
    own = F.col("employee_id")
    return links.select(own, "up", F.lit(1).alias("level"), own.alias("top_id"), own.alias("lowest"),
                        F.lit(1).cast("long").alias("below"), F.when(F.lit(with_path), own.cast("string")).alias("path"))


def climb(chains: DataFrame) -> DataFrame:
    """Extend every chain by that of the employee it has reached."""
    above = chains.select(*(F.col(c).alias(f"{c}_") for c in chains.columns))
    reports = chains.where("up is not null").groupBy(F.col("up").alias("boss")).agg(F.sum("below").alias("more"))
    longer = chains.join(above, F.col("up") == F.col("employee_id_"), "left").join(
        reports, F.col("employee_id") == F.col("boss"), "left")
    return longer.select(
        "employee_id", F.col("up_").alias("up"), (F.col("level") + F.coalesce("level_", F.lit(0))).alias("level"),
        F.coalesce("top_id_", "top_id").alias("top_id"), F.least("lowest", "lowest_").alias("lowest"),
        (F.col("below") + F.coalesce("more", F.lit(0))).alias("below"),
        F.when(F.col("employee_id_").isNull(), F.col("path")).otherwise(F.concat("path_", F.lit("/"), "path")).alias("path"),
    ).checkpoint()


def in_loops(links: DataFrame, n: int) -> DataFrame:
    """employee_id and all_reports of the ``n`` employees whose chains never end.

    After ``n`` steps every chain has arrived in its loop. Everyone who leads to a loop reports to each of its members.
    """
    chains, steps = first_steps(links, with_path=False), 1
    while steps < n:
        chains, steps = climb(chains), 2 * steps
    members = chains.select(F.col("up").alias("member")).distinct()
    loops = chains.select(F.col("employee_id").alias("member"), F.col("lowest").alias("loop")).join(members, "member")
    sizes = (chains.join(loops, F.col("up") == F.col("member")).groupBy("loop").agg(F.count("*").alias("size")))
    whole = loops.join(sizes, "loop").select(F.col("member").alias("employee_id"), "size")
    return chains.join(whole, "employee_id", "left").select(
        "employee_id", (F.coalesce("size", "below") - 1).alias("all_reports"))


def reporting_tree(staff: DataFrame) -> DataFrame:
    """Level, top, path and numbers of reports of employees (employee_id, manager_id), one row each.

    A manager who is no employee ends the chain. In loops, and below them, level, top and path are null.
    """
    bosses = staff.select(F.col("employee_id").alias("up"))
    links = staff.join(bosses, F.col("manager_id") == F.col("up"), "left").select("employee_id", "up").checkpoint()
    chains, open_before = first_steps(links), None
    while (still_open := chains.where("up is not null").count()) not in (0, open_before):
        chains, open_before = climb(chains), still_open
    tree = chains.where("up is null").select("employee_id", "level", "top_id", "path", (F.col("below") - 1).alias("all_reports"))
    if still_open:
        endless = links.join(chains.where("up is not null").select("employee_id"), "employee_id")
        tree = tree.unionByName(in_loops(endless, still_open), allowMissingColumns=True)
    direct = (links.where("up <> employee_id").groupBy(F.col("up").alias("employee_id"))
              .agg(F.count("*").alias("direct_reports")))
    return tree.join(direct, "employee_id", "left").select(
        "employee_id", "level", "top_id", "path", F.coalesce("direct_reports", F.lit(0)).alias("direct_reports"), "all_reports")


def management_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """The reporting tree of all employees."""
    return reporting_tree(clean_staff(spark, base).select("employee_id", "manager_id"))
