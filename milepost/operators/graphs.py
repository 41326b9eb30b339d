"""Connected components and shortest paths in a logarithmic number of iterations.

Each iteration is materialized to Parquet rather than checkpointed. A checkpoint inherits the size
estimate of its joins, and those estimates would multiply across iterations until computing them
stalls query planning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from milepost.sources.scratch import materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` of undirected edges between bigints ``a`` and ``b``.

    Each iteration hashes the node IDs, merges every node into the lowest of itself and its
    neighbours, and continues on the contracted graph (randomised contraction; Bögeholz, Brand and
    Todor, 2020). The 64-bit hash is one-to-one on 64-bit IDs, so disconnected nodes never merge.
    The only per-node aggregate is a minimum, so high-degree nodes do not cause skew.
    """
    mappings = []
    while True:
        symmetric_edges = edges.select("a", "b").union(edges.select("b", "a"))
        min_hash = F.min(least(xxhash64("a"), xxhash64("b")))
        mappings.append(
            materialize_to_parquet(
                symmetric_edges.groupBy(col("a").alias("node")).agg(
                    min_hash.alias("into")
                )
            )
        )
        edges = materialize_to_parquet(
            edges.join(mappings[-1].toDF("a", "one"), "a")
            .join(mappings[-1].toDF("b", "other"), "b")
            .filter(col("one") != col("other"))
            .select(
                least("one", "other").alias("a"), greatest("one", "other").alias("b")
            )
            .distinct()
        )
        if edges.isEmpty():
            break

    # Identify a component by the iteration that contracted its last edge and its node ID then.
    components = None
    for depth, mapping in reversed(list(enumerate(mappings))):
        component_id = struct(lit(depth).alias("depth"), "into")
        if components is not None:
            mapping = mapping.join(
                components.withColumnRenamed("node", "into"), "into", "left"
            )
            component_id = coalesce("component", component_id)
        components = mapping.select("node", component_id.alias("component"))
    return components


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum ``hops`` between distinct nodes along edges from ``start`` to ``end``.

    Once all shortest paths up to length n are known, any longer one up to length 2n is a path of
    exactly length n followed by a known path. Each iteration therefore doubles the length covered.
    """
    distinct_endpoints = col("start") != col("end")
    paths = materialize_to_parquet(
        edges.filter(distinct_endpoints).withColumn("hops", lit(1))
    )
    max_hops = 1
    while not (frontier := paths.filter(col("hops") == max_hops)).isEmpty():
        # The join fans out, so repartition even a small input across all cores first.
        extended_paths = (
            frontier.select("start", col("end").alias("via"))
            .repartition(edges.sparkSession.sparkContext.defaultParallelism, "start")
            .join(paths.withColumnRenamed("start", "via"), "via")
            .select("start", "end", (col("hops") + max_hops).alias("hops"))
        )
        paths = materialize_to_parquet(
            paths.unionByName(extended_paths.filter(distinct_endpoints))
            .groupBy("start", "end")
            .agg(F.min("hops").alias("hops"))
        )
        max_hops *= 2
    return paths
