"""Tests for ad-hoc SQL queries and date ranges."""

from datetime import date, datetime, timezone

import pytest
from quayside.jobs.adhoc import date_range, query_date_range, run_query
from tests.support import rows


def test_end_date_defaults_to_today():
    before = datetime.now(timezone.utc).date()
    assert (
        before <= date_range("2024-01-01")["end"] <= datetime.now(timezone.utc).date()
    )


@pytest.mark.parametrize("end", ["", 0, "soon"])
def test_rejects_empty_or_invalid_end_date(end):
    with pytest.raises(ValueError, match="end of a date range"):
        date_range("2024-01-01", end)
