"""Groups of linked entities (possible fraud rings) as connected components.

Two entities are linked when one status line names both, or when they share a
customer.  Instead of emitting every pair inside a line or a customer (which
grows with the square of a hot customer's entities), each entity is joined to
a *hub* (the line, or the customer) and then linked to the hub's smallest
entity.  Components are found on these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertflow.config import DEFAULT_CONFIG, JobConfig
from alertflow.operators.components import connected_components
from alertflow.operators.groups import with_group_value
from alertflow.plans.common import all_mutations, tables
from alertflow.schemas import KEY


def entity_hubs(muts: DataFrame) -> DataFrame:
    """(key, hub) links: each status line is a hub for its entities, each customer for theirs."""
    line = F.concat(F.lit("line:"), F.col("object_uri"), F.lit("#"), F.col("line_no").cast("string"))
    hubs = F.array(F.when(F.col("kind") != "arrival", line), F.concat(F.lit("customer:"), F.col("customer_id")))
    # Both links come from one row, so that the mutations are read once.
    links = muts.where(F.col(KEY).isNotNull()).select(KEY, F.explode(hubs).alias("hub"))
    return links.where(F.col("hub").isNotNull()).distinct()


def entity_components(links: DataFrame) -> DataFrame:
    """(key, label) where label is the smallest key of the key's component (binary string order).

    Each key is linked to the smallest key of its hubs.  That joins the same keys as the hubs do, with far fewer links.
    """
    pairs = with_group_value(links, "hub", KEY, "least", F.min(KEY), F.min).select(KEY, "least")
    return connected_components(pairs).select(F.col("node").alias(KEY), F.col("component").alias("label"))


def linked_entity_groups(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per entity in a group of two or more: the group's smallest key and its size."""
    muts = all_mutations(tables(spark, base_dir), cfg)
    labels = entity_components(entity_hubs(muts))
    sized = with_group_value(labels, "label", KEY, "group_size", F.count(F.lit(1)), F.sum)
    return sized.where(F.col("group_size") >= 2).select(KEY, F.col("label").alias("group_id"), "group_size")
