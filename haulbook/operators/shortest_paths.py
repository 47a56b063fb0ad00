"""All-pairs shortest path distances for a road network."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.settings import MAX_BROADCAST_ROADS, parallelism
from haulbook.storage import materialize_with_count


def shortest_paths(roads: DataFrame) -> DataFrame:
    """Return the shortest path ``length`` for each pair of connected nodes ``a`` < ``b``.

    ``roads`` holds undirected edges (``a``, ``b``, ``length``) with integer node ids and positive lengths, and is read
    several times. A network within the broadcast limit is broadcast, with source nodes partitioned across tasks.
    A larger one is relaxed by iterative joins, one hop per iteration.
    """
    edges = roads.select("a", "b", "length").union(roads.select("b", "a", "length"))
    can_broadcast = roads.count() <= MAX_BROADCAST_ROADS.of(roads.sparkSession)
    paths = _search_in_tasks(edges) if can_broadcast else _relax_by_joins(edges)
    return paths.where(F.col("a") < F.col("b"))


def _search_in_tasks(edges: DataFrame) -> DataFrame:
    spark = edges.sparkSession
    broadcast_edges = spark.sparkContext.broadcast(
        [column.to_numpy() for column in edges.toArrow().columns]
    )

    def compute_distances(batches):
        a, b, lengths = broadcast_edges.value
        nodes, src = np.unique(a, return_inverse=True)
        dst = np.searchsorted(nodes, b)
        for batch in batches:
            for source_node in batch["a"]:
                distances = _relax(
                    np.where(nodes == source_node, 0.0, np.inf), src, dst, lengths
                )
                reachable = np.isfinite(distances)
                yield pd.DataFrame(
                    {
                        "a": source_node,
                        "b": nodes[reachable],
                        "length": distances[reachable],
                    }
                )

    source_nodes = edges.select("a").repartition(parallelism(spark), "a").distinct()
    return source_nodes.mapInPandas(compute_distances, "a long, b long, length double")


def _relax(
    distances: np.ndarray, src: np.ndarray, dst: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    improved = np.isfinite(distances)
    while improved.any():
        active_edges = improved[src]
        prev_distances = distances.copy()
        np.minimum.at(
            distances,
            dst[active_edges],
            prev_distances[src[active_edges]] + lengths[active_edges],
        )
        improved = distances < prev_distances
    return distances


def _relax_by_joins(edges: DataFrame) -> DataFrame:
    next_hops = edges.toDF("b", "next", "step")
    paths = edges.withColumn("improved", F.lit(True))
    num_improved = 1
    while num_improved:
        extended_paths = (
            paths.where("improved")
            .join(next_hops, "b")
            .select(
                "a",
                F.col("next").alias("b"),
                (F.col("length") + F.col("step")).alias("length"),
                "improved",
            )
            .where(F.col("a") != F.col("b"))
        )
        candidates = paths.withColumn("improved", F.lit(False)).unionByName(
            extended_paths
        )
        shortest = candidates.groupBy("a", "b").agg(
            F.min(F.struct("length", "improved")).alias("best")
        )
        paths, num_improved = materialize_with_count(
            shortest.select("a", "b", "best.*"), "paths", F.col("improved")
        )
    return paths.drop("improved")
