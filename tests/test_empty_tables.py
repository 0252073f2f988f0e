import pytest

from tickwin.catalog import QUERIES


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(query_result, empty_tables, name):
    assert len(query_result(name, empty_tables)) == 0
