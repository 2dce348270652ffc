"""Group claims into connected components by shared policies or vehicles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.functions.keys import normalize_key_or_null, normalize_vin
from claimpost.operators.components import build_star_edges, with_component
from claimpost.operators.joins import lookup_join
from claimpost.sources.tables import read_tables
from claimpost.sources.workspace import materialize


def group_claims(claims: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return each claim's ``group_id`` (the lowest claim ID in its group) and ``group_size``.

    Claims on the same policy are always connected, so each policy is a single graph node. Only
    vehicles that appear under multiple policies produce edges.
    """
    policies = claims.select(
        "claim_id", normalize_key_or_null("policy_number").alias("policy")
    )
    policy_nodes = policies.groupBy("policy").agg(F.min("claim_id").alias("node"))
    claim_nodes = materialize(
        lookup_join(policies, policy_nodes, ["policy"]).select(
            "claim_id", F.coalesce("node", "claim_id").alias("node")
        )
    )
    vins = vehicles.select("claim_id", normalize_vin("vin").alias("vin")).dropna()
    vin_nodes = materialize(
        lookup_join(vins, claim_nodes, ["claim_id"], "inner").drop("claim_id")
    )
    edges = build_star_edges(vin_nodes, ["vin"])

    grouped = with_component(claim_nodes, "node", edges, "group_id")
    group_sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return lookup_join(grouped, group_sizes, ["group_id"]).select(
        "claim_id", "group_id", "group_size"
    )


def linked_claim_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each claim to a group of related claims whose letters should be consistent.

    Claims are related by a shared policy or full VIN, either directly or transitively.
    """
    return group_claims(*read_tables(spark, data_dir, "claims", "vehicles"))
