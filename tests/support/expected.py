"""Expected query results, computed by each query's SQL or Python reference implementation."""

from haulbook.queries.statements import build_statement, list_statement_names
from tests.support import plain_audits, plain_ingest, plain_runs
from tests.support.compare import run_sql


def _find_reference_impl(query_name):
    candidates = (
        getattr(module, query_name, None)
        for module in (plain_audits, plain_ingest, plain_runs)
    )
    return next(filter(None, candidates), None)


def has_exact_result(query_name):
    return (
        query_name in list_statement_names()
        or _find_reference_impl(query_name) is not None
    )


def expected_rows(query_name, data_dir):
    return (
        run_sql(build_statement(query_name), data_dir)
        if query_name in list_statement_names()
        else list(_find_reference_impl(query_name)(data_dir))
    )
