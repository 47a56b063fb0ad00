"""Connected components for graphs of any diameter and component size."""

import itertools
import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.operators.joins import join_lookup
from haulbook.schemas import schema_of
from haulbook.settings import MAX_TASK_ROWS
from haulbook.storage import materialize, materialize_with_count

_log = logging.getLogger(__name__)


def group_by_shared_links(memberships_df: DataFrame) -> DataFrame:
    """Group the nodes of (``node``, ``link``) rows that share a link, directly or transitively.

    Returns ``node`` and ``component``, the minimum node in its group. Isolated nodes are omitted. Each member of a link
    is connected only to that link's minimum node, which avoids generating all pairs for links with many members.
    """
    hubs_df = (
        memberships_df.groupBy("link")
        .agg(F.min("node").alias("hub"), F.max("node").alias("highest"))
        .where(F.col("hub") != F.col("highest"))
    )
    star_edges_df = join_lookup(memberships_df, hubs_df, ["link"], "inner").where(
        F.col("node") != F.col("hub")
    )
    return connected_components(
        star_edges_df.select(F.col("hub").alias("a"), F.col("node").alias("b"))
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its ``component``, the minimum reachable node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every node into the neighbour
    with the lowest hash, which shrinks any graph, including long chains, by a constant factor. Once the remaining edges
    fit in a single task, that task labels them. Each iteration is materialized to scratch space.
    """
    max_task_rows = MAX_TASK_ROWS.of(edges_df.sparkSession)
    mapping_dfs = []
    for seed in itertools.count():
        edges_df, edge_count = materialize_with_count(edges_df, "edges")
        if edge_count <= max_task_rows:
            break
        _log.info("contracting %d edges", edge_count)
        mapping_dfs.append(materialize(_min_hash_neighbours(edges_df, seed), "merges"))
        edges_df = _contract(edges_df, mapping_dfs[-1])

    labels_df = _label_in_single_task(edges_df)
    if not mapping_dfs:
        return labels_df
    for mapping_df in reversed(mapping_dfs):
        resolved_df = join_lookup(
            mapping_df, labels_df.withColumnRenamed("node", "into"), ["into"]
        )
        labels_df = resolved_df.select(
            "node", F.coalesce("component", "into").alias("component")
        )
    labels_df = materialize(labels_df, "labels")
    min_nodes_df = labels_df.groupBy("component").agg(F.min("node").alias("lowest"))
    return join_lookup(labels_df, min_nodes_df, ["component"]).select(
        "node", F.col("lowest").alias("component")
    )


def _min_hash_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    a, b = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in "ab"
    )
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("offer")
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["node"].alias("into"))


def _contract(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges_df = join_lookup(
            edges_df, mapping_df.toDF(endpoint, f"{endpoint}_into"), [endpoint], "inner"
        )
    endpoints = F.least("a_into", "b_into").alias("a"), F.greatest(
        "a_into", "b_into"
    ).alias("b")
    return edges_df.select(*endpoints).where(F.col("a") != F.col("b")).distinct()


def _label_in_single_task(edges_df: DataFrame) -> DataFrame:
    def label_partition(batches):
        pdfs = list(batches)
        if pdfs:
            edges_pdf = pd.concat(pdfs)
            codes, nodes = pd.factorize(
                pd.concat([edges_pdf["a"], edges_pdf["b"]]), sort=True
            )
            labels = label_components(len(nodes), *np.split(codes, 2))
            yield pd.DataFrame({"node": nodes, "component": nodes[labels]})

    node_type = edges_df.schema["a"].dataType
    return edges_df.coalesce(1).mapInPandas(
        label_partition, schema_of(node=node_type, component=node_type)
    )


def label_components(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the minimum reachable node for each of ``0 .. num_nodes-1``, given edges between ``a`` and ``b``."""
    labels = np.arange(num_nodes)
    while (is_unmerged := labels[a] != labels[b]).any():
        a = labels[a[is_unmerged]]
        b = labels[b[is_unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels
