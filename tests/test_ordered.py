"""Jobs that follow an order of rows, against DuckDB statements and plain loops; the skewed rows are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from clickrelay.operators.funnels import page_transitions
from clickrelay.operators.ordered import carried
from clickrelay.operators.visits import click_visits, watermark_delays
from clickrelay.plans import clicks, funnels, history, logs, messages
from clickrelay.sources.envelopes import read_table
from tests.compare import assert_same, duck

JOBS = [(clicks.click_visits, clicks.CLICK_VISITS_SQL), (clicks.click_retention, clicks.CLICK_RETENTION_SQL),
        (clicks.watermark_delay_report, clicks.WATERMARK_DELAY_REPORT_SQL), (funnels.page_transitions, funnels.PAGE_TRANSITIONS_SQL),
        (funnels.os_type_funnels, funnels.OS_TYPE_FUNNELS_SQL), (funnels.conversion_sources, funnels.CONVERSION_SOURCES_SQL),
        (funnels.page_report, funnels.PAGE_REPORT_SQL), (messages.offset_gaps, messages.OFFSET_GAPS_SQL),
        (history.device_state_history, history.DEVICE_STATE_HISTORY_SQL), (logs.service_health, logs.SERVICE_HEALTH_SQL)]


@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_match_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), duck(tables), sql)


@pytest.fixture(scope="module")
def skewed():
    """Two thirds of the rows have one key; values are often missing."""
    rng = np.random.default_rng(4)
    return [("hot" if rng.random() < 2 / 3 else f"k{rng.integers(9)}", int(at), int(rng.integers(99)) if rng.random() < 0.2 else None)
            for at in rng.permutation(3000)]


@pytest.mark.parametrize("keys", [("key",), ()])
@pytest.mark.parametrize("largest", [False, True])
@pytest.mark.parametrize("current", [False, True])
def test_values_are_carried_across_parts(spark, skewed, keys, largest, current):
    rows = spark.createDataFrame(skewed, "key string, at int, value int")
    got = sorted(map(tuple, carried(rows, keys, ("at",), ("value",), largest, current).select("key", "at", "value").collect()))
    so_far, want = {}, []
    for key, at, value in sorted(skewed, key=lambda r: r[1]):
        place = key if keys else None
        before = so_far.get(place)
        if value is not None:
            so_far[place] = max(value, before) if largest and before is not None else value
        want.append((key, at, so_far.get(place) if current else before))
    assert sorted(want, key=str) == sorted(got, key=str)


def test_one_user_with_most_clicks(spark, skewed):
    start = dt.datetime(2025, 6, 2)
    rows = [(key, start + dt.timedelta(minutes=int(at) * 7), start + dt.timedelta(minutes=int(at) * 7 - (at % 5) * 30), 0, at, value or 0) for key, at, value in skewed]
    frame = spark.createDataFrame(rows, "uid string, timestamp timestamp, event_time timestamp, partition int, offset int, click_count int")
    visits = click_visits(frame).collect()
    assert sum(v.events for v in visits) == len(rows)
    times = {}
    for uid, _, at, *_ in rows:
        times.setdefault(uid, []).append(at)
    pauses = sum(b - a > dt.timedelta(minutes=30) for own in times.values() for a, b in zip(sorted(own), sorted(own)[1:], strict=False))
    assert len(visits) == len(times) + pauses
    latest, late = dt.datetime.min, 0
    for _, _, at, *_ in sorted(rows, key=lambda r: r[1]):
        late += at < latest - dt.timedelta(minutes=60) if latest > dt.datetime.min else 0
        latest = max(latest, at)
    report = {r.delay_seconds: r for r in watermark_delays(frame, (0, 3600)).collect()}
    assert report[3600].late_events == late > 0 and report[0].events == len(rows)


def test_nothing_to_follow(spark, skewed):
    views = spark.createDataFrame([], "sessionid string, view_id long, timestamp long, pageurl string")
    assert page_transitions(views).count() == 0
    none = spark.createDataFrame([], "uid string, timestamp timestamp, event_time timestamp, partition int, offset int, click_count int")
    assert [tuple(r) for r in watermark_delays(none, (0,)).collect()] == [(0, 0, 0, 0, 0)]
    assert click_visits(none).count() == 0
