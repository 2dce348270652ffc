"""Standardize insured names within each policy so that letters are addressed consistently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.functions.keys import normalize_key_or_null
from claimpost.functions.names import normalize_name
from claimpost.operators.components import with_component
from claimpost.operators.joins import lookup_join
from claimpost.operators.similarity import build_fuzzy_match_edges
from claimpost.sources.tables import read_table
from claimpost.sources.workspace import materialize


def standardize_names(claims: DataFrame) -> DataFrame:
    """Cluster each policy's claims by name and pick each cluster's most frequent spelling.

    Clusters are connected components of fuzzy matches. Matching runs on distinct spellings, which
    are few even for fleet policies.
    """
    spelling_key = ["scope", "insured_name"]
    claim_names = claims.select(
        "claim_id",
        normalize_key_or_null("policy_number").alias("scope"),
        "insured_name",
    )
    spellings = materialize(
        claim_names.dropna()
        .groupBy(*spelling_key)
        .agg(F.count("*").alias("claims"), F.min("claim_id").alias("first_claim"))
        .withColumn("text", normalize_name("insured_name"))
    ).where(F.col("text") != "")
    nodes = materialize(
        spellings.groupBy("scope", "text").agg(F.min("first_claim").alias("node"))
    )
    nodes = with_component(nodes, "node", build_fuzzy_match_edges(nodes), "group_id")

    clustered = materialize(
        lookup_join(spellings, nodes, ["scope", "text"], "inner").drop("text", "node")
    )
    sort_key = F.struct(-F.col("claims"), "first_claim")
    standard_names = clustered.groupBy("group_id").agg(
        F.min_by("insured_name", sort_key).alias("standard_name")
    )
    resolved = lookup_join(
        claim_names,
        lookup_join(clustered, standard_names, ["group_id"]),
        spelling_key,
        "inner",
    )
    return resolved.select("claim_id", "insured_name", "group_id", "standard_name")


def standard_insured_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized insured name to use in each claim's letters.

    Claims without a policy number or a name are excluded.
    """
    return standardize_names(read_table(spark, data_dir, "claims"))
