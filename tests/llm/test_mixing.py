import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulbook.llm.mixing import MixTarget, mix_sources, solve_exponent
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows

SIZES = np.array([90_000.0, 4_000.0, 1_000.0])
SOURCES = np.array([1, 2, 2])


@pytest.fixture(scope="module")
def skewed(spark):
    source = F.when(F.col("id") % 50 == 0, "rare").when(F.col("id") % 5 > 0, "hot")
    text = F.repeat(F.lit("word "), (F.col("id") % 7 + 1).cast("int"))
    return spark.range(5000).select(
        F.col("id").alias("doc_id"), text.alias("text"), source.alias("source")
    )


def compute_mixing_weights(exponent):
    scaled_sizes = np.repeat(SIZES, SOURCES) ** exponent
    return scaled_sizes / scaled_sizes.sum()


def entropy(weights):
    return -weights @ np.log(weights)


def test_exponent_reaches_target_entropy_unless_capped_by_max_epochs():
    weights = compute_mixing_weights(
        solve_exponent(SIZES, SOURCES, MixTarget(entropy_gain=0.5, max_epochs=100))
    )
    assert entropy(weights) == pytest.approx(
        (entropy(compute_mixing_weights(1)) + math.log(5)) / 2
    )
    weights = compute_mixing_weights(
        solve_exponent(SIZES, SOURCES, MixTarget(entropy_gain=0.5, max_epochs=3))
    )
    assert weights[-1] * 100_000 / 1_000 == pytest.approx(3)
    assert solve_exponent(SIZES, SOURCES, MixTarget(entropy_gain=0)) == pytest.approx(1)


def test_rejects_infeasible_token_budget():
    with pytest.raises(ValueError, match="cannot be drawn"):
        solve_exponent(SIZES, SOURCES, MixTarget(budget_tokens=400_001))


def test_sources_meet_budgets_epoch_by_epoch_and_are_evenly_interleaved(skewed):
    mix = mix_sources(skewed, MixTarget(budget_tokens=25_000)).toPandas()
    source_sizes = dict(skewed.fillna("none").groupBy("source").count().collect())
    for source, rows in mix.fillna({"source": "none"}).groupby("source"):
        weight = rows.source_weight.iloc[0]
        sample_counts = rows.doc_id.value_counts()
        assert -1 < rows.n_tokens.sum() - 25_000 * weight < 7
        assert rows[rows.position < 0.25].n_tokens.sum() == pytest.approx(
            25_000 * weight / 4, abs=8
        )
        min_count = (
            sample_counts.min() if len(sample_counts) == source_sizes[source] else 0
        )
        assert sample_counts.max() <= min(min_count + 1, 4)
    assert mix.source_weight.unique().sum() == pytest.approx(1)
    first_epoch, second_epoch = (
        mix[(mix.source == "rare") & (mix.epoch == epoch)].sort_values("position")
        for epoch in (0, 1)
    )
    assert list(first_epoch.doc_id) != list(second_epoch.doc_id)


def test_mix_depends_on_seed_but_not_partitioning(skewed):
    with_length = skewed.withColumn("Length", F.length("text"))
    baseline, repartitioned, reseeded = (
        sort_rows(mix_sources(docs, tokens_column="length", seed=seed).collect())
        for docs, seed in (
            (with_length, 0),
            (with_length.repartition(3), 0),
            (with_length, 1),
        )
    )
    assert baseline == repartitioned != reseeded


def test_zero_entropy_gain_samples_each_edge_case_row_with_tokens_once(awkward):
    mix = mix_sources(awkward, MixTarget(entropy_gain=0)).select(
        "doc_id", "source", "epoch", "block"
    )
    assert sort_rows(mix.collect()) == sort_rows(
        (row[0], row[3], 0, "mine") for row in EDGE_CASE_ROWS[3:]
    )


def test_empty_input_returns_empty_result(nothing):
    assert mix_sources(nothing).collect() == []
