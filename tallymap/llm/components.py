"""Connected components of near duplicates, identified by their lowest member id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.llm.frames import salted_lookup_join
from tallymap.operators.components import with_connected_component
from tallymap.storage.scratch import stage_table


def assign_component_ids(
    nodes: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Replace each node's ``first_id`` with ``component_id``, the lowest ``first_id`` in its connected component."""
    components = stage_table(
        with_connected_component(nodes, node_col, edges), "components"
    )
    component_ids = components.groupBy(F.col("component").alias("key")).agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("n_rows")
    )
    component_ids = stage_table(
        component_ids.where(F.col("n_rows") > 1), "component-names"
    )
    joined = salted_lookup_join(
        components, F.col("component"), component_ids, "name", F.col(node_col)
    )
    component_id = F.coalesce("name.component_id", "first_id")
    return joined.select(
        *nodes.drop("first_id").columns, component_id.alias("component_id")
    )
