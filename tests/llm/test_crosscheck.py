"""Cross-check reports that can be expressed in plain SQL against DuckDB reference queries."""

import pytest

from quayside.crosscheck import build_statement
from quayside.llm import queries
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.nearest_embeddings, "nearest_embeddings"),
    ],
)
def test_report_matches_reference_sql(spark, data_dir, query, name):
    folder = str(data_dir / "sf0.01")
    assert_matches_sql(query(spark, folder), folder, build_statement(name))
