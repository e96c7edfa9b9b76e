"""Connected components of frauds linked by shared customers or merchants.

Customers and merchants are graph nodes and each fraud is one edge, so the edge count grows
linearly rather than quadratically, even for a merchant with millions of frauds.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.measures import explode_records, build_struct
from cardsieve.operators.skew import lookup_join
from cardsieve.sources.scratch import stage


def relabel_nodes(
    staged_df: DataFrame, mapping_df: DataFrame, *columns: str
) -> DataFrame:
    """Replace node IDs in ``columns`` using ``mapping_df``. Unmapped nodes are left unchanged."""
    # Salt on a hash of the original row, because many rows may be remapped to the same hub.
    relabeled_df = staged_df.withColumn("_origin", F.xxhash64(*staged_df.columns))
    for column in columns:
        joined_df = lookup_join(
            relabeled_df,
            mapping_df.toDF(column, "_moved"),
            column,
            salt="_origin",
            source=staged_df,
        )
        relabeled_df = joined_df.withColumn(column, F.coalesce("_moved", column)).drop(
            "_moved"
        )
    return relabeled_df.drop("_origin")


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, drop self-loops and stage the result."""
    ordered_df = edges_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return stage(ordered_df.filter(F.col("a") != F.col("b")).distinct(), "edges")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with a representative node of its ``component``.

    Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration maps every node to the neighbor with the smallest hash, itself
    included, and contracts the graph onto those representatives. The graph shrinks by a constant factor
    on average, so even a long chain needs only O(log n) iterations, each cheaper than the last.

    Each hash seed is used for two iterations. A hub mapped to its smallest neighbor in the first absorbs
    all its other neighbors in the second, whereas a new seed would merge only half of them.
    """
    mappings = []
    edges_df = _normalize_edges(edges_df)
    for iteration in count():
        if edges_df.isEmpty():
            break
        adjacency_df = edges_df.select(
            explode_records(
                [
                    build_struct(node=F.col(src), other=F.col(dst))
                    for src, dst in ("ab", "ba")
                ]
            )
        )
        hashed_nodes = (
            build_struct(draw=F.xxhash64(F.lit(iteration // 2), name), node=F.col(name))
            for name in ("node", "other")
        )
        mapping_df = stage(
            adjacency_df.groupBy("node").agg(
                F.min(F.least(*hashed_nodes))["node"].alias("component")
            ),
            "moves",
        )
        mappings.append(mapping_df)
        edges_df = _normalize_edges(relabel_nodes(edges_df, mapping_df, "a", "b"))

    # Compose the mappings in reverse order so that the smallest tables are joined first.
    components_df = mappings.pop() if mappings else edges_df.toDF("node", "component")
    for mapping_df in reversed(mappings):
        components_df = relabel_nodes(mapping_df, components_df, "component")
    return components_df


def build_link_groups(frauds_df: DataFrame) -> DataFrame:
    """Assign each fraud to a linked group, with the group's fraud, customer and merchant counts.

    ``group_id`` is the minimum transaction ID in the group.
    """

    def build_node_id(entity_type: str) -> Column:
        return F.concat(F.lit(entity_type[0]), f"{entity_type}_id")

    frauds_df = stage(
        frauds_df.select("transaction_id", "customer_id", "merchant_id"), "frauds"
    )
    components_df = connected_components(
        frauds_df.select(
            build_node_id("customer").alias("a"), build_node_id("merchant").alias("b")
        )
    )
    fraud_nodes_df = frauds_df.withColumn(
        "component",
        F.coalesce(
            build_node_id("customer"),
            build_node_id("merchant"),
            build_node_id("transaction"),
        ),
    )
    members_df = stage(
        relabel_nodes(fraud_nodes_df, components_df, "component"), "linked-frauds"
    )
    groups_df = members_df.groupBy("component").agg(
        F.min("transaction_id").alias("group_id"),
        F.count("*").alias("group_frauds"),
        F.count_distinct("customer_id").alias("group_customers"),
        F.count_distinct("merchant_id").alias("group_merchants"),
    )
    assignments_df = members_df.select("transaction_id", "component")
    return lookup_join(
        assignments_df,
        stage(groups_df, "fraud-groups"),
        "component",
        salt="transaction_id",
    ).drop("component")
