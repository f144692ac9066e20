"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Adjacency lists are never collected. Each node's minimum neighbour is computed with an aggregation, which
reduces high-degree nodes map-side before the shuffle, and is joined back with a salted join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, greatest, least, posexplode

from quadrille.operators.records import salted_join
from quadrille.sources.storage import resolve_output_folder
from quadrille.sources.tables import write_table


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the smallest reachable node ID.

    The smallest node of each component is omitted. Each iteration is written to a table in the shared folder.
    Checkpointing would retain Spark's size estimate, which every self-join squares until query planning hangs.
    """
    output_dir = resolve_output_folder(pairs_df.sparkSession, None)
    iteration = 0
    endpoint_cols = greatest(*pairs_df.columns).alias("high"), least(
        *pairs_df.columns
    ).alias("low")
    edges_df = write_table(
        pairs_df.select(*endpoint_cols).filter("high != low").distinct(),
        output_dir,
        "edges-0",
    )
    while not _is_star_forest(edges_df):
        iteration += 1
        edges_df = write_table(
            _small_star(_large_star(edges_df)), output_dir, f"edges-{iteration}"
        )
    return edges_df.toDF("node", "component")


def _with_min_neighbour(edges_df: DataFrame, join_key: str, salt_col: str) -> DataFrame:
    min_neighbour_df = (
        edges_df.groupBy("high").agg(F.min("low")).toDF(join_key, "smallest")
    )
    return salted_join(edges_df, min_neighbour_df, [join_key], spread_by=salt_col)


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = _with_min_neighbour(edges_df, "low", "high")
    return joined_df.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = _with_min_neighbour(edges_df, "high", "low")
    return joined_df.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees_df.filter("is_high = 1 AND degree > 1").isEmpty()
