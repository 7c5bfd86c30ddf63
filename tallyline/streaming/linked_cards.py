"""Cards tied together through shared members, so that one stolen card leads to the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..plans.fraud.members import read_members
from ..sources.tables import saved
from .feedback import read_ledger


def card_groups(swipes: DataFrame, members: DataFrame) -> DataFrame:
    """Per card its group, the cards in the group, and the frauds of the card and of the group.

    A swipe (card_id, member_id, status) or a row of ``members`` (card_id, member_id) ties its card to its member; cards
    with a common member are linked, and a group holds all cards that links reach. A null member ties nothing, and rows
    without a card are left out. The group is named after its smallest card.
    """
    used = swipes.groupBy("card_id", "member_id").agg(F.count_if(F.col("status") == "FRAUD").alias("frauds"))
    held = members.select("card_id", "member_id").distinct().withColumn("frauds", F.lit(0).cast("long"))
    ties = saved(used.unionByName(held).where("card_id IS NOT NULL"), "card_members")
    # Each card is linked to the smallest card of its member, not to every other one, so links grow with the ties alone.
    smallest = ties.where("member_id IS NOT NULL").groupBy("member_id").agg(F.min("card_id").alias("b"))
    links = ties.join(smallest, "member_id").select(F.col("card_id").alias("a"), "b")
    group = F.coalesce("component", "card_id").alias("group_id")
    cards = saved(ties.groupBy("card_id").agg(F.sum("frauds").alias("frauds"))
                  .join(connected_components(links), F.col("card_id") == F.col("node"), "left")
                  .select("card_id", group, "frauds"), "card_groups")
    groups = cards.groupBy("group_id").agg(F.count("*").alias("cards"), F.sum("frauds").alias("group_frauds"))
    return cards.join(groups, "group_id").select("card_id", "group_id", "cards", "frauds", "group_frauds")


def linked_card_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of linked cards over history, live verdicts and card holder details."""
    return card_groups(read_ledger(spark, base), read_members(spark, base))
