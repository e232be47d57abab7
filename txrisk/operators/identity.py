"""Customers linked through shared phone numbers (possible mule networks).

Every customer is linked to the smallest customer id with the same normalised
phone number, so a phone shared by very many customers adds one link each;
groups are the connected components of these links, however long the chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.parsing import trimmed
from txrisk.operators.components import connected_components


def normalized_phone(col: str = "phone_number") -> F.Column:
    """Phone trimmed of white space; a leading '06' becomes '+316'."""
    t = trimmed(col)
    return F.when(t.startswith("06"), F.regexp_replace(t, "^06", "+316")).otherwise(t)


def phone_clusters(customers: DataFrame) -> DataFrame:
    """customer_id, cluster_id (smallest id of its group), cluster_size, for
    groups of two or more distinct customers."""
    owners = (customers.select("customer_id", normalized_phone().alias("phone"))
              .where(F.col("phone").isNotNull() & (F.col("phone") != "")))
    first = owners.groupBy("phone").agg(F.min("customer_id").alias("first_id"))
    groups = connected_components(owners.join(first, "phone"), "customer_id", "first_id").checkpoint()
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size")
