"""Inner-product k-nearest-neighbour graph construction using NN-descent (Dong, Charikar and Li, 2011).

A neighbour's neighbour is likely to be a neighbour. Each pass joins the graph with its reverse to build every node's
neighbourhood, then joins the neighbourhoods to the points. Members of a neighbourhood become candidate neighbours of
each other, and every node keeps its best candidates so far. Each pass is materialized to shared storage, so losing an
executor only requires recomputing part of one pass.

Nodes are hashed into blocks only so that a task fetches each point once and can use vectorized operations. Hub nodes do
not cause skew: their reverse neighbours are capped before the shuffle, and each block requests and updates a hub once.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from haulbook.llm.arrays import explode_indices, run_start_mask, find_run_bounds
from haulbook.llm.vectors import FetchedPoints, Points, flatten_list_column
from haulbook.storage import materialize

_log = logging.getLogger(__name__)

_NEIGHBOUR_LISTS_SCHEMA = (
    "node long, neighbours array<long>, scores array<float>, is_new array<boolean>"
)
_MAX_BLOCK_MEMBERS = 2**20
_PRODUCT_BATCH_SIZE = 2**19
_CANDIDATE_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class NNDescentConfig:
    degree: int = 32  # neighbours per node
    start_group: int = (
        1024  # approximate size of the two random groups searched for a node's initial neighbours
    )
    settled_share: float = (
        0.3  # convergence threshold: stop once a pass replaces at most this fraction of the edges
    )
    max_passes: int = 12


def build_graph(
    points: Points, descent: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Build and materialize a deterministic k-NN graph: one row per ``node``, with ``neighbours`` nearest first."""
    n_members = 2 * descent.degree + 1
    n_blocks = max(
        points.blocks_for(points.count, n_members),
        math.ceil(points.count * n_members / _MAX_BLOCK_MEMBERS),
    )
    initial_points = points.table.withColumn("floor", F.lit(-math.inf).cast("float"))
    candidates = _generate_candidates(
        _init_neighbourhoods(points, descent), initial_points, n_blocks, descent.degree
    )
    graph, _ = _merge_top_neighbours(candidates, n_blocks, descent.degree)

    for pass_index in range(descent.max_passes):
        threshold = F.coalesce(
            F.get("scores", descent.degree - 1), F.lit(-math.inf).cast("float")
        )
        with_threshold = points.table.join(
            graph.select("node", threshold.alias("floor")), "node"
        )
        candidates = _generate_candidates(
            build_neighbourhoods(graph, descent.degree),
            with_threshold,
            n_blocks,
            descent.degree,
        )
        existing = graph.withColumn(
            "is_new", F.array_repeat(F.lit(False), F.size("neighbours"))
        )
        graph, n_replaced = _merge_top_neighbours(
            candidates.union(existing), n_blocks, descent.degree
        )
        _log.info("pass %d replaced %d edges", pass_index + 1, n_replaced)
        if n_replaced <= descent.settled_share * descent.degree * points.count:
            break
    return graph


def build_neighbourhoods(graph: DataFrame, degree: int) -> DataFrame:
    """Return each ``node`` with its ``members``: itself, its neighbours and the ``degree`` nodes that rank it highest.

    ``new_members`` holds the members whose edge was added in the last pass.
    """
    edges = F.arrays_zip("neighbours", "is_new")
    reversed_edges = graph.select(
        F.col("node").alias("member"), F.posexplode(edges).alias("rank", "edge")
    ).select(F.col("edge.neighbours").alias("node"), "member", "rank", "edge.is_new")
    row_number = F.row_number().over(
        Window.partitionBy("node").orderBy("rank", "member")
    )
    reverse_neighbours = (
        reversed_edges.withColumn("place", row_number)
        .where(F.col("place") <= degree)
        .groupBy("node")
        .agg(
            F.collect_list(
                F.struct(F.col("member").alias("neighbours"), "is_new")
            ).alias("backward")
        )
    )
    all_edges = F.coalesce(F.concat(edges, "backward"), edges)
    return graph.join(reverse_neighbours, "node", "left").select(
        "node",
        F.array_union(all_edges["neighbours"], F.array("node")).alias("members"),
        F.filter(all_edges, lambda edge: edge["is_new"])["neighbours"].alias(
            "new_members"
        ),
    )


def _init_neighbourhoods(points: Points, descent: NNDescentConfig) -> DataFrame:
    """Return two independent random groupings of the nodes, with the same schema as :func:`build_neighbourhoods`."""
    n_groups = math.ceil(points.count / descent.start_group) or 1
    group_ids = F.array(
        *(
            2 * F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(n_groups)) + seed
            for seed in (0, 1)
        )
    )
    members = points.table.select(
        F.col("node").alias("member"), F.explode(group_ids).alias("node")
    )
    return members.groupBy("node").agg(
        *(F.collect_list("member").alias(name) for name in ("members", "new_members"))
    )


def _generate_candidates(
    neighbourhoods: DataFrame, points: DataFrame, n_blocks: int, degree: int
) -> DataFrame:
    """Run the local join per block, returning each member's top candidates above its score threshold (``floor``)."""
    neighbourhoods = neighbourhoods.select(
        F.pmod("node", F.lit(n_blocks)).alias("block"), "members", "new_members"
    )
    requests = neighbourhoods.select(F.explode("members").alias("node"), "block")
    node_blocks = requests.groupBy("node").agg(F.collect_set("block").alias("by"))
    fetched = points.join(node_blocks, "node").select(
        F.explode("by").alias("for_block"), "node", "code", "scale", "floor"
    )
    cogrouped = neighbourhoods.groupBy("block").cogroup(fetched.groupBy("for_block"))
    return cogrouped.applyInArrow(
        lambda left, right: _local_join(left, right, degree), _NEIGHBOUR_LISTS_SCHEMA
    )


def _merge_top_neighbours(
    candidates: DataFrame, n_blocks: int, degree: int
) -> tuple[DataFrame, int]:
    """Keep each node's top ``degree`` candidates. Return the materialized graph and the number of new edges."""

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, top_edges = np.zeros(0, np.int64), []
        for batch in batches:
            sources, nodes = pd.factorize(
                np.concatenate([nodes, batch["node"].to_numpy()])
            )
            (sizes, neighbours), (_, scores), (_, is_new) = (
                flatten_list_column(batch[name]) for name in _Edges._fields[1:]
            )
            batch_edges = _Edges(
                np.repeat(sources[-len(batch) :], sizes), neighbours, scores, is_new
            )
            top_edges = [_Edges.best_of([*top_edges, batch_edges], degree)]
        yield top_edges[0].as_lists(nodes)

    merged = (
        candidates.withColumn("block", F.pmod("node", F.lit(n_blocks)))
        .groupBy("block")
        .applyInArrow(merge_batches, _NEIGHBOUR_LISTS_SCHEMA)
    )
    observation = Observation()
    observed = merged.observe(
        observation, F.sum(F.size(F.array_remove("is_new", False))).alias("edges")
    )
    return materialize(observed, "neighbour-graph"), observation.get.get("edges") or 0


def _local_join(neighbourhoods: pa.Table, fetched: pa.Table, degree: int) -> pa.Table:
    """Compare the pairs in each neighbourhood that include a new member. Scores omit the source node's scale."""
    points = FetchedPoints(fetched)
    sizes, members = flatten_list_column(neighbourhoods["members"])
    new_sizes, new_members = flatten_list_column(neighbourhoods["new_members"])
    cells = explode_indices(sizes)
    width = sizes.max()
    rows, is_valid, is_new = (
        np.zeros((len(neighbourhoods), width), dtype)
        for dtype in (np.int32, bool, bool)
    )
    rows[cells], is_valid[cells] = points.rows_of(members), True
    new_member_keys = explode_indices(new_sizes)[0] * len(fetched) + points.rows_of(
        new_members
    )
    is_new[cells] = pd.Index(cells[0] * len(fetched) + rows[cells]).isin(
        new_member_keys
    )
    thresholds = np.where(is_valid, fetched["floor"].to_numpy()[rows], np.inf)

    batches, edge_buffer, chunk_size = [], [], _PRODUCT_BATCH_SIZE // width**2 + 1
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(neighbourhoods), chunk_size)
    ):
        codes = points.codes(rows[chunk])
        scores = (
            codes
            @ codes.transpose(0, 2, 1).copy()
            * points.scales[rows[chunk]][:, None, :]
        )
        is_candidate = (
            (is_new[chunk, :, None] | is_new[chunk, None, :])
            & is_valid[chunk, None, :]
            & ~np.eye(width, dtype=bool)
        )
        is_candidate &= scores > thresholds[chunk, :, None]
        if width > 4 * degree:
            is_candidate &= (
                scores
                >= np.partition(np.where(is_candidate, scores, -np.inf), -degree)[
                    ..., -degree, None
                ]
            )
        indices = np.flatnonzero(is_candidate)
        sources = rows[chunk].ravel()[indices // width]
        targets = rows[chunk][indices // width**2, indices % width]
        edge_buffer.append(
            _Edges(
                sources,
                points.nodes[targets],
                scores.ravel()[indices],
                np.ones(len(indices), bool),
            )
        )
        if sum(
            len(edges.owners) for edges in edge_buffer
        ) > _CANDIDATE_BATCH_SIZE or chunk.stop >= len(neighbourhoods):
            batches.append(_Edges.best_of(edge_buffer, degree).as_lists(points.nodes))
            edge_buffer = []
    return pa.Table.from_batches(batches)


class _Edges(NamedTuple):
    owners: np.ndarray  # source nodes, encoded as small integer indices
    neighbours: np.ndarray
    scores: np.ndarray
    is_new: np.ndarray

    @staticmethod
    def best_of(parts: list["_Edges"], degree: int) -> "_Edges":
        """Return each source node's top ``degree`` distinct edges, in order. Existing edges win over new duplicates."""
        edges = _Edges(*map(np.concatenate, zip(*parts)))
        # Packed sort key: source index (21 bits), descending score (24), neighbour hash (17) and is_new flag (1).
        score_bits = edges.scores.view(np.int32).astype(np.int64)
        score_desc = (
            2**31 - 1 - np.where(score_bits < 0, score_bits ^ 2**31 - 1, score_bits)
            >> 8
        )
        keys = (
            (edges.owners.astype(np.int64) << 24 | score_desc) << 17
            | edges.neighbours >> 40 & 2**17 - 1
        ) << 1
        order = np.argsort(keys | edges.is_new)
        order = order[run_start_mask(keys[order], edges.neighbours[order])]
        starts, ends = find_run_bounds(edges.owners[order])
        order = order[explode_indices(ends - starts)[1] < degree]
        return _Edges(*(column[order] for column in edges))

    def as_lists(self, nodes: np.ndarray) -> pa.RecordBatch:
        starts, _ = find_run_bounds(self.owners)
        lists = (
            pa.ListArray.from_arrays(np.append(starts, len(self.owners)), column)
            for column in self[1:]
        )
        return pa.record_batch(
            [nodes[self.owners[starts]], *lists], ["node", *self._fields[1:]]
        )
