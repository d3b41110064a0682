"""Every query with a reference SQL statement must return the same rows as that statement."""

from tests.compare import assert_same_rows, parametrize_queries, run_reference_query
from wakeline.plans.statements import list_statement_names


@parametrize_queries(
    *list_statement_names(), on=("sample_dir", "awkward_dir", "empty_dir")
)
def test_query_matches_reference_sql(result, query, data_dir):
    assert_same_rows(result, run_reference_query(query, data_dir))
