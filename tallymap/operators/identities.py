"""Entity resolution for polling places: group the spellings that refer to the same site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.addresses import folded
from tallymap.operators.components import with_connected_component
from tallymap.operators.joins import join_by_key
from tallymap.operators.lines import all_not_null, spellings
from tallymap.operators.ranking import with_row_number
from tallymap.schemas import SPELLING_KEY
from tallymap.storage.scratch import materialize


def resolve_sites(lines: DataFrame) -> DataFrame:
    """Cluster spellings that share a normalized name or address, directly or transitively.

    Each row gets its site's spelling count and canonical name and address, taken from the
    spelling that sorts first.
    """
    # Ids follow the spellings' sort order, so a component's minimum id is its canonical spelling.
    numbered = materialize(with_row_number(spellings(lines), [], SPELLING_KEY, "id"))
    match_key = ["cd_municipio", "field", "text"]
    attributes = (
        numbered.unpivot(["id", "cd_municipio"], ["name", "address"], "field", "text")
        .withColumn("text", folded("text"))
        .where(all_not_null("text"))
    )
    # Linking each spelling to the minimum id for its match key gives the same components as linking all pairs.
    min_ids = attributes.groupBy(*match_key).agg(F.min("id").alias("parent"))
    edges = (
        join_by_key(attributes, min_ids, match_key)
        .where(F.col("id") != F.col("parent"))
        .select(F.col("id").alias("node"), "parent")
        .distinct()
    )
    members = with_connected_component(numbered, "id", edges)
    canonical = F.when(F.col("id") == F.col("component"), F.struct("name", "address"))
    sites = members.groupBy("component").agg(
        F.min(canonical).alias("site"), F.count("*").alias("spellings")
    )
    return join_by_key(members, sites, ["component"]).select(
        *SPELLING_KEY,
        F.col("site.name").alias("site_name"),
        F.col("site.address").alias("site_address"),
        "spellings",
    )
