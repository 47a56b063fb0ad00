import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulbook.llm import queries
from haulbook.llm.neighbours import BeamSearchConfig, _beam_search, nearest_neighbours
from haulbook.llm.nn_descent import NNDescentConfig, build_graph
from haulbook.llm.vectors import MAX_BLOCK_BYTES, Points, select_valid_vectors
from haulbook.storage import materialize
from tests.support.plain_tables import group_by, table
from tests.support.sessions import configured


def make_embeddings_df(spark, rows):
    return materialize(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
        "embeddings",
    )


def compute_recall(rows, vectors, k):
    """Check the ranks, order and scores of each query's results, then return recall@k."""
    num_hits = 0
    for query_id, results in group_by(sorted(rows), "query_id").items():
        scores = vectors @ vectors[query_id]
        assert [row.rank for row in results] == list(range(1, k + 1))
        assert [row.score for row in results] == pytest.approx(
            [scores[row.vec_id] for row in results], abs=1e-12
        )
        assert results == sorted(results, key=lambda row: (-row.score, row.vec_id))
        true_neighbours = [
            vec_id
            for vec_id in np.argsort(-scores.round(12), kind="stable")
            if vec_id != query_id
        ][:k]
        num_hits += len({row.vec_id for row in results}.intersection(true_neighbours))
    return num_hits / len(rows)


def test_nn_descent_converges_from_poor_initial_graph_regardless_of_block_size(spark):
    vectors = np.random.default_rng(0).normal(size=(600, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    valid_vectors = select_valid_vectors(
        make_embeddings_df(spark, enumerate(vectors.tolist()))
    )
    points = Points.of(valid_vectors)
    vec_id_by_node = dict(valid_vectors.select("node", "vec_id").collect())
    true_neighbours = np.argsort(-vectors @ vectors.T, axis=1)[:, 1:11]

    def run_nn_descent(iterations):
        return dict(
            build_graph(points, NNDescentConfig(10, 20, 0, iterations))
            .select("node", "neighbours")
            .collect()
        )

    def compute_graph_recall(graph):
        return np.mean(
            [
                vec_id_by_node[neighbour] in true_neighbours[vec_id_by_node[node]]
                for node, neighbours in graph.items()
                for neighbour in neighbours
            ]
        )

    graph = run_nn_descent(3)
    assert (
        compute_graph_recall(run_nn_descent(0)) < 0.15
        and compute_graph_recall(graph) > 0.9
    )
    with configured(spark, {MAX_BLOCK_BYTES.key: 10_000}):
        assert run_nn_descent(3) == graph


def test_search_recall_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 1.5, size=(3000, 1))
    vectors[::3] = vectors[0]
    options = {
        "k": 10,
        "descent": NNDescentConfig(degree=16, start_group=64),
        "search": BeamSearchConfig(beam=64),
    }
    embeddings = make_embeddings_df(spark, enumerate(vectors.tolist()))
    rows = nearest_neighbours(
        embeddings, F.col("vec_id") % 50 == 0, **options
    ).collect()
    assert len(rows) == 60 * 10 and compute_recall(rows, vectors, 10) >= 0.9


def test_beam_search_follows_chain_with_one_better_node_per_step(spark):
    valid_vectors = select_valid_vectors(
        make_embeddings_df(spark, [(vec_id, [1.0 + vec_id]) for vec_id in range(23)])
    )
    nodes = dict(valid_vectors.select("vec_id", "node").collect())
    adjacency = {vec_id: [vec_id] for vec_id in nodes} | {
        0: range(20),
        19: [19, 20],
        20: [20, 21],
        21: [21, 22],
    }
    rows = [
        (nodes[vec_id], [nodes[neighbour] for neighbour in neighbours])
        for vec_id, neighbours in adjacency.items()
    ]
    graph = materialize(
        spark.createDataFrame(rows, "node long, members array<long>"), "links"
    )
    (result,) = _beam_search(
        graph.filter(F.col("node") == nodes[0]),
        Points.of(valid_vectors),
        graph,
        20,
        BeamSearchConfig(),
    ).collect()
    assert result.beam[:3] == [nodes[22], nodes[21], nodes[20]]


def test_default_config_recall_on_input_much_larger_than_initial_groups(spark):
    vectors = np.random.default_rng(2).normal(
        size=(30 * NNDescentConfig().start_group, 64)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = nearest_neighbours(
        make_embeddings_df(spark, enumerate(vectors.tolist())), F.col("vec_id") < 100
    ).collect()
    assert len(rows) == 100 * 20 and compute_recall(rows, vectors, 20) >= 0.9


def test_query_recall_against_brute_force(spark, data_root):
    embeddings = sorted(
        table(str(data_root / "sf0.1"), "embeddings"), key=lambda row: row["vec_id"]
    )
    result = queries.embedding_neighbours(spark, str(data_root / "sf0.1"))
    rows = result.collect()
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        len(rows) == len(embeddings)
        and compute_recall(rows, np.array([row["embedding"] for row in embeddings]), 20)
        >= 0.9
    )


def test_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-1.0, 5.0]),
        (4, [2.0]),
        (3, [2.0, 7.0]),
        (None, [9.0, 9.0]),
    ]
    vectors = make_embeddings_df(spark, [*rows, *enumerate(invalid_vectors, 10)])
    vectors = vectors.withColumns(
        dict.fromkeys(["node", "score", "rank", "query_id"], F.lit("mine"))
    )
    actual = nearest_neighbours(vectors, ~F.col("vec_id").between(2, 4)).collect()
    assert sorted(actual) == [(1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 2, -1.0)]


@pytest.mark.parametrize(
    ("size", "expected"), [(0, []), (2, [(0, 1, 1, 4.0), (1, 1, 0, 4.0)])]
)
def test_handles_empty_input_and_single_distinct_vector(spark, size, expected):
    assert (
        sorted(
            nearest_neighbours(
                make_embeddings_df(spark, enumerate([[2.0]] * size)), F.lit(True)
            ).collect()
        )
        == expected
    )
