"""Connected components using the alternating large-star and small-star algorithm.

See Kiveris et al., "Connected components in MapReduce and beyond", 2014. Edges point from the
larger ``node`` to the smaller ``component``. Each step needs only one value per node, its smallest
neighbour, which is aggregated before the shuffle and joined back with high-degree nodes salted.
Adjacency lists are never materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.measures import explode_records, build_struct
from cardsieve.llm.documents import store_narrow
from cardsieve.operators.skew import lookup_join


def _with_smallest_neighbour(
    edges_df: DataFrame, join_key: str, salt_col: str
) -> DataFrame:
    smallest_df = edges_df.groupBy(F.col("node").alias("of")).agg(F.min("component"))
    return lookup_join(
        edges_df,
        store_narrow(smallest_df.toDF(join_key, "smallest"), "smallest-neighbours"),
        join_key,
        salt=salt_col,
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = _with_smallest_neighbour(edges_df, "component", "node")
    new_edges_df = joined_df.select(
        "node", F.coalesce("smallest", "component").alias("component")
    )
    return store_narrow(new_edges_df.distinct(), "edges")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its remaining smaller neighbours to its smallest neighbour."""
    node = F.when(F.col("component") == F.col("smallest"), F.col("node")).otherwise(
        F.col("component")
    )
    joined_df = _with_smallest_neighbour(edges_df, "node", "component")
    return store_narrow(
        joined_df.select(
            node.alias("node"), F.col("smallest").alias("component")
        ).distinct(),
        "edges",
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        explode_records(
            [
                build_struct(end=F.col(name), is_leaf=name == "node")
                for name in edges_df.columns
            ]
        )
    )
    nodes_df = endpoints_df.groupBy("end").agg(
        (F.bool_or("is_leaf") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes_df.filter("unsettled").isEmpty()


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each ``node`` in a table of pairs with the smallest node in its connected ``component``.

    The smallest node of a component has no output row. Duplicate pairs, self-loops and pairs with a null are ignored.
    """
    oriented_df = pairs_df.select(
        F.greatest(*pairs_df.columns).alias("node"),
        F.least(*pairs_df.columns).alias("component"),
    )
    edges_df = store_narrow(
        oriented_df.filter(F.col("node") != F.col("component")).distinct(), "edges"
    )
    while not _is_star_forest(edges_df):
        edges_df = _small_star(_large_star(edges_df))
    return edges_df
