"""Approximate nearest neighbours by inner product: greedy beam search on an NN-descent graph.

All queries traverse the graph in parallel. Each step joins the frontier nodes of their beams to the graph, then joins
those nodes' neighbours to the points, so both the graph and the vectors stay distributed. The search compares one-byte
quantized codes; the resulting candidates are rescored exactly on the original vectors.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulbook.llm.arrays import sizes_to_offsets, explode_indices
from haulbook.llm.nn_descent import NNDescentConfig, build_graph, build_neighbourhoods
from haulbook.llm.vectors import (
    FetchedPoints,
    Points,
    flatten_list_column,
    select_valid_vectors,
)
from haulbook.operators.joins import join_lookup
from haulbook.storage import materialize, materialize_with_count

_log = logging.getLogger(__name__)

_SEARCH_STATE_SCHEMA = (
    "start long, beam array<long>, scores array<float>, open array<long>"
)


@dataclass(frozen=True)
class BeamSearchConfig:
    beam: int = 320  # beam width; larger values increase recall and cost


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 20,
    descent: NNDescentConfig = NNDescentConfig(),
    search: BeamSearchConfig = BeamSearchConfig(),
) -> DataFrame:
    """Find the approximate ``k`` nearest other rows for each row of ``embeddings`` that matches ``is_query``.

    Requires ``vec_id`` and ``embedding`` columns. Returns ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``,
    the double-precision inner product of the original vectors. Ties go to the smaller id. Every row is indexed, and
    identical vectors always share one node.

    Rows with a null id, or whose vector is null, empty, zero or has a null or non-finite component, are excluded.
    Shorter vectors are treated as zero-padded. Duplicate rows count once, and different vectors with the same id count
    as one row with their highest score. Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < k < search.beam:
        raise ValueError("k must be positive and smaller than the beam")
    vectors = select_valid_vectors(embeddings)
    queries = select_valid_vectors(embeddings.where(is_query)).distinct()
    start_nodes = queries.select("node").distinct()
    with _disable_aqe(embeddings.sparkSession):
        points = Points.of(vectors)
        adjacency = materialize(
            build_neighbourhoods(build_graph(points, descent), descent.degree).drop(
                "new_members"
            ),
            "links",
        )
        beams = _beam_search(
            adjacency.join(start_nodes, "node"),
            points,
            adjacency,
            2 * descent.degree,
            search,
        )

    # Among identical vectors, only the k lowest ids can reach the top k. Keep one extra in case one is the query.
    row_number = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    eligible_vectors = (
        vectors.distinct()
        .withColumn("place", row_number)
        .where(F.col("place") <= k + 1)
    )
    neighbour_nodes = beams.select("start", F.explode("beam").alias("node")).where(
        "node != start"
    )
    candidate_nodes = neighbour_nodes.union(start_nodes.select("node", "node"))
    candidates = join_lookup(candidate_nodes, eligible_vectors, ["node"], "inner")
    pairs = join_lookup(
        queries.toDF("query_id", "query", "start"), candidates, ["start"], "inner"
    )
    scored = (
        pairs.where("query_id != vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max(_inner_product()).alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


@contextmanager
def _disable_aqe(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable adaptive query execution (AQE) for the session.

    NN-descent passes and search steps join on keys that cannot be skewed, so AQE has no partitions to split. It would
    only re-plan after every shuffle and coalesce their small but compute-heavy blocks into too few tasks.
    """
    conf_key = "spark.sql.adaptive.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "false")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _inner_product() -> Column:
    products = F.array_compact(
        F.zip_with(
            "query", "embedding", lambda a, b: a.cast("double") * b.cast("double")
        )
    )
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def _beam_search(
    start_nodes: DataFrame,
    points: Points,
    adjacency: DataFrame,
    edges_per_node: int,
    search: BeamSearchConfig,
) -> DataFrame:
    """Search for each start node's vector, beginning at its neighbours. Return each ``start`` with its final ``beam``.

    A search finishes only when every node in its beam has been expanded.
    """
    empty_array = F.array()
    states = start_nodes.select(
        F.col("node").alias("start"),
        empty_array.cast("array<long>").alias("beam"),
        empty_array.cast("array<float>").alias("scores"),
        F.col("members").alias("open"),
    )
    is_active = F.size("open") > 0
    finished = None
    while True:
        states, n_active = materialize_with_count(states, "walks", is_active)
        finished = (
            states.where(~is_active)
            if finished is None
            else finished.union(states.where(~is_active))
        )
        if not n_active:
            return finished
        _log.info("%d walks go on", n_active)
        n_blocks = points.blocks_for(n_active, search.beam * edges_per_node)
        states = _run_search_step(
            states.where(is_active).withColumn(
                "block", F.pmod("start", F.lit(n_blocks))
            ),
            points,
            adjacency,
            search,
        )


def _run_search_step(
    states: DataFrame, points: Points, adjacency: DataFrame, search: BeamSearchConfig
) -> DataFrame:
    """Fetch the frontier nodes' adjacency lists and neighbouring points once per block, then advance the beams."""

    def group_requests(df: DataFrame, nodes: Column, blocks: Column) -> DataFrame:
        requests = df.select(F.explode(nodes).alias("node"), blocks.alias("by"))
        return requests.groupBy("node").agg(
            F.array_distinct(F.flatten(F.collect_set("by"))).alias("by")
        )

    frontier_adjacency = group_requests(states, F.col("open"), F.array("block")).join(
        adjacency, "node"
    )
    query_requests = states.select(
        F.array("start").alias("members"), F.array("block").alias("by")
    )
    point_requests = frontier_adjacency.select("members", "by").union(query_requests)
    requested_points = group_requests(
        point_requests, F.col("members"), F.col("by")
    ).join(points.table, "node")
    fetched = frontier_adjacency.unionByName(
        requested_points, allowMissingColumns=True
    ).withColumn("by", F.explode("by"))
    cogrouped = states.groupBy("block").cogroup(fetched.groupBy("by"))
    return cogrouped.applyInArrow(
        lambda left, right: _advance_beams(left, right, search), _SEARCH_STATE_SCHEMA
    )


def _advance_beams(
    states: pa.Table, fetched: pa.Table, search: BeamSearchConfig
) -> pa.Table:
    points = FetchedPoints(fetched.filter(pc.is_valid(fetched["code"])))
    adjacency = fetched.filter(pc.is_valid(fetched["members"]))
    neighbour_counts, neighbours = flatten_list_column(adjacency["members"])
    offsets = sizes_to_offsets(neighbour_counts)
    neighbour_rows = points.rows_of(neighbours)
    adjacency_index = pd.Index(adjacency["node"].to_numpy())

    next_states = {"beam": [], "scores": [], "open": []}
    for query_row, beam, scores, frontier in zip(
        points.rows_of(states["start"].to_numpy()),
        *(states[name].to_numpy() for name in next_states)
    ):
        frontier_rows = adjacency_index.get_indexer(frontier)
        parent_indices, positions = explode_indices(neighbour_counts[frontier_rows])
        rows = pd.unique(
            neighbour_rows[offsets[frontier_rows][parent_indices] + positions]
        )
        new_scores = points.codes(rows) @ points.codes(query_row) * points.scales[rows]

        threshold = scores[-1] if len(beam) == search.beam else -np.inf
        candidates = np.flatnonzero(new_scores > threshold)
        candidates = candidates[~np.isin(points.nodes[rows[candidates]], beam)]
        nodes = np.append(beam, points.nodes[rows[candidates]])
        scores = np.append(scores, new_scores[candidates])
        top_indices = np.lexsort((nodes, -scores))[: search.beam]
        is_new = top_indices >= len(beam)
        next_states["beam"].append(nodes[top_indices])
        next_states["scores"].append(scores[top_indices])
        next_states["open"].append(nodes[top_indices][is_new])
    columns = {
        name: pa.array(values, states[name].type)
        for name, values in next_states.items()
    }
    return pa.table({"start": states["start"], **columns})
