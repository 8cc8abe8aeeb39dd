"""Identity resolution: link customer accounts through every person ID they have been associated with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit

from tillmart.operators.components import connected_components
from tillmart.operators.joins import lookup_join
from tillmart.plans.relations import PERSON
from tillmart.sources.scratch import materialize


def identity_groups(raw_customers: DataFrame) -> DataFrame:
    """Return each account's ``group_id`` (the lowest account ID in its connected component) and the group size.

    Takes raw rows because deduplication keeps only one person ID per account. Only accounts with multiple
    person IDs produce edges, so connected components are computed on that small subset.
    """
    id_map = raw_customers.select("customer_id", PERSON).where(isnotnull("customer_id"))
    accounts = materialize(
        id_map.groupBy("customer_id").agg(
            F.min(PERSON).alias("home"), F.max(PERSON).alias("last")
        )
    )
    multi_id = accounts.where(col("home") != col("last")).select("customer_id", "home")
    edges = lookup_join(id_map, multi_id, "customer_id", "inner", raw_customers).where(
        col(PERSON) != col("home")
    )
    components = materialize(
        connected_components(edges.select("home", PERSON).distinct())
    )

    component_lookup = components.withColumnRenamed("node", "home")
    identified = lookup_join(
        accounts.where(isnotnull("home")), component_lookup, "home", source=accounts
    )
    members = materialize(
        identified.select(
            "customer_id", coalesce("component", "home").alias("component")
        )
    )
    groups = (
        members.groupBy("component")
        .agg(F.min("customer_id").alias("group_id"), count("*").alias("accounts"))
        .join(
            components.groupBy("component").agg(count("*").alias("person_ids")),
            "component",
            "left",
        )
        .fillna({"person_ids": 1})
    )
    unidentified = accounts.where(isnull("home")).select(
        "customer_id", "customer_id", lit(1), lit(0)
    )
    grouped = lookup_join(members, groups, "component", source=members)
    return grouped.select("customer_id", "group_id", "accounts", "person_ids").union(
        unidentified
    )
