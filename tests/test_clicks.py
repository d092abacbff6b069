"""Click parsing, window totals and latest-total cells against DuckDB statements."""

from __future__ import annotations

import pytest

from clickrelay.plans import clicks
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job, sql", [
    (clicks.parse_clicks, clicks.PARSED_CLICKS_SQL),
    (clicks.click_parse_rejects, clicks.CLICK_REJECTS_SQL),
    (clicks.clicks_per_user, clicks.CLICKS_PER_USER_SQL),
    (clicks.sliding_clicks, clicks.SLIDING_CLICKS_SQL),
    (clicks.click_stat_upsert, clicks.CLICK_STAT_UPSERT_SQL),
])
def test_click_jobs_match_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)


@pytest.mark.parametrize("job, sql", [
    (clicks.clicks_by_os_type, clicks.CLICKS_BY_OS_TYPE_SQL),
    (clicks.click_reject_summary, clicks.CLICK_REJECT_SUMMARY_SQL),
])
def test_click_reports_match_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)
