"""Compare every exact query with its reference implementation in SQL or plain Python."""

import re
from pathlib import Path

import pytest

from haulbook.queries import predictions
from haulbook.queries.catalog import QUERIES
from tests.support.builders import write_tables
from tests.support.compare import assert_same_rows
from tests.support.expected import expected_rows, has_exact_result
from tests.support.shapes import OutputContracts

OUTPUT_CONTRACTS = OutputContracts()
EXACT_QUERIES = [name for name in QUERIES if has_exact_result(name)]


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_without_cross_joins_or_row_wise_python_udfs(
    spark, data_dir, name, capsys
):
    result = QUERIES[name](spark, data_dir)
    expected = expected_rows(name, data_dir)
    OUTPUT_CONTRACTS.assert_columns(name, result)
    assert_same_rows(result, expected)
    OUTPUT_CONTRACTS.assert_key(name, expected)
    result.explain()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        capsys.readouterr().out,
    )


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_edge_case_tables_produce_non_empty_expected_results(odd_dir, name):
    assert expected_rows(name, odd_dir)


def test_every_query_is_listed_in_the_documentation():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(re.findall(r"(?m)^- `(\w+)`", query_docs)) == set(QUERIES)


def test_only_estimates_and_predictions_lack_an_exact_result():
    assert all(
        name.startswith("approx_") or hasattr(predictions, name)
        for name in set(QUERIES) - set(EXACT_QUERIES)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_empty_result_with_declared_columns(spark, tmp_path, name):
    result = QUERIES[name](spark, write_tables(tmp_path))
    OUTPUT_CONTRACTS.assert_columns(name, result)
    assert result.collect() == []
