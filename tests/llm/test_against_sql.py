"""Check the corpus queries that can be expressed in plain SQL against their reference SQL."""

import pytest

from tests.compare import assert_tables_equal, run_sql
from tickwin.llm.decontamination import benchmark_contamination
from tickwin.llm.jaccard import near_duplicate_classes
from tickwin.llm.substrings import repeated_passages
from tickwin.sql import load_sql

QUERIES = [benchmark_contamination, near_duplicate_classes, repeated_passages]


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_reference_sql(spark, medium_tables, query):
    assert_tables_equal(
        query(spark, medium_tables), run_sql(load_sql(query.__name__), medium_tables)
    )
