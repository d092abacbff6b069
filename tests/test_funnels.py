"""Sessions and funnels against DuckDB statements and a plain Python funnel rule."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickrelay.operators import funnels as ops
from clickrelay.plans import funnels
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job, sql", [
    (funnels.goal_catalog, funnels.GOAL_CATALOG_SQL),
    (funnels.sessionize_page_views, funnels.SESSIONIZE_SQL),
    (funnels.funnel_status, funnels.FUNNEL_STATUS_SQL),
    (funnels.funnel_by_goal, funnels.FUNNEL_BY_GOAL_SQL),
    (funnels.funnel_all_goals, funnels.ALL_GOAL_STATUSES_SQL),
    (funnels.funnel_conversion_summary, funnels.FUNNEL_CONVERSION_SUMMARY_SQL),
    (funnels.apply_page_view_spec, funnels.APPLY_PAGE_VIEW_SPEC_SQL),
])
def test_funnel_jobs_match_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)


def python_status(flow, pages):
    k = 0
    for p in pages:
        if k < len(flow) and p.startswith(flow[k]):
            k += 1
    return 0 if k == 0 else (2 if k == len(flow) else 1)


# Hand-derived cases: flow, pages, status.
CASES = [
    (["/a", "/b", "/c"], ["/a/1", "/x", "/b", "/c"], 2),
    (["/a", "/b", "/c"], ["/a", "/c"], 1),
    (["/a", "/b", "/c"], ["/b", "/c"], 0),
    (["/a", "/b"], ["/b", "/a"], 1),
    (["/a", "/a"], ["/a"], 1),
    (["/a"], ["/about"], 2),
    (["/a"], ["/A"], 0),
    (["/a", " /b"], ["/a", "/b"], 1),
    ([], ["/a"], 0),
    (["/a"], [], 0),
]


@pytest.mark.parametrize("flow, pages, status", CASES)
def test_funnel_rule_cases(spark, flow, pages, status):
    assert python_status(flow, pages) == status
    df = spark.createDataFrame([(pages,)], "pages array<string>")
    got = df.select(ops.funnel_status(F.col("pages"), flow).alias("s")).first()["s"]
    assert got == status


@settings(max_examples=40, deadline=None)
@given(flow=st.lists(st.sampled_from(["/a", "/b", "/ab", "/c", ""]), max_size=4),
       pages=st.lists(st.sampled_from(["/a", "/ab", "/b", "/c", "/abc", "/x"]), max_size=8))
def test_funnel_rule_matches_python(spark, flow, pages):
    df = spark.createDataFrame([(pages,)], "pages array<string>")
    got = df.select(ops.funnel_status(F.col("pages"), flow).alias("s")).first()["s"]
    assert got == python_status(flow, pages)


def test_sessions_keep_copies_once_and_skip_unusable_views(spark):
    # Made-up page views: a repeated view, a tie on time, a null url and a null time.
    rows = [
        (1, "s1", 100, "/cart"), (1, "s1", 100, "/cart"), (2, "s1", 100, "/checkout"),
        (3, "s1", None, "/x"), (4, "s1", 50, None), (5, "s2", None, None),
    ]
    views = spark.createDataFrame(rows, "view_id long, sessionid string, timestamp long, "
                                        "pageurl string")
    got = {r["sessionid"]: r for r in ops.sessionize(views).collect()}
    assert got["s1"]["pages"] == ["/cart", "/checkout"]
    assert got["s1"]["views"] == 4 and got["s1"]["first_ms"] == 50
    assert got["s2"]["pages"] == [] and got["s2"]["first_ms"] is None
    statuses = {r["sessionid"]: r["status"]
                for r in ops.session_statuses(views, ["/cart", "/cart"]).collect()}
    assert statuses == {"s1": 1, "s2": 0}


@settings(max_examples=25, deadline=None)
@given(sessions=st.lists(st.lists(st.sampled_from(["/a", "/ab", "/b", "/c", "/x"]),
                                  max_size=7), min_size=1, max_size=4),
       flows=st.lists(st.lists(st.sampled_from(["/a", "/b", "/ab", "/c", ""]), max_size=4),
                      min_size=1, max_size=3))
def test_distributed_walk_matches_python(spark, sessions, flows):
    rows, view = [], 0
    for sid, pages in enumerate(sessions):
        for t, url in enumerate(pages):
            view += 1
            rows.append((view, f"s{sid}", 1000 + t, url))
            if t % 3 == 1:
                rows.append((view, f"s{sid}", 1000 + t, url))  # a delivered copy
        rows.append((10_000 + sid, f"s{sid}", None, "/a"))  # a view without time
    views = spark.createDataFrame(rows, "view_id long, sessionid string, timestamp long, "
                                        "pageurl string")
    goals = [(f"g{i}", f) for i, f in enumerate(flows)]
    got = {(r["sessionid"], r["goal_id"]): r["status"]
           for r in ops.all_goal_statuses(views, goals).collect()}
    want = {(f"s{sid}", g): python_status(f, pages)
            for sid, pages in enumerate(sessions) for g, f in goals}
    assert got == want


def test_completion_times_match_python(spark, sf001):
    import pyarrow.parquet as pq
    goals = dict((r["goal_id"], list(r["flow"]))
                 for r in funnels.goal_catalog(spark, sf001).collect())
    views = {}
    for r in pq.read_table(f"{sf001}/page_views.parquet").to_pylist():
        if r["pageurl"] is not None and r["timestamp"] is not None:
            views.setdefault(r["sessionid"], {})[r["view_id"]] = (r["timestamp"], r["pageurl"])
    want = {}
    for sid, vs in views.items():
        pages = sorted((ts, vid, url) for vid, (ts, url) in vs.items())
        for g, flow in goals.items():
            k, hits = 0, []
            for ts, _, url in pages:
                if k < len(flow) and url.startswith(flow[k]):
                    k += 1
                    hits.append(ts)
            if flow and k == len(flow):
                want[(sid, g)] = (hits[0], hits[-1], hits[-1] - hits[0])
    got = {(r["sessionid"], r["goal_id"]): (r["entered_ms"], r["completed_ms"], r["duration_ms"])
           for r in funnels.funnel_completion_times(spark, sf001).collect()}
    assert got == want and len(got) > 0


def test_drop_off_matches_python(spark, sf001):
    import pyarrow.parquet as pq
    goals = dict((r["goal_id"], list(r["flow"]))
                 for r in funnels.goal_catalog(spark, sf001).collect())
    views = {}
    for r in pq.read_table(f"{sf001}/page_views.parquet").to_pylist():
        if r["pageurl"] is not None and r["timestamp"] is not None:
            views.setdefault(r["sessionid"], {})[r["view_id"]] = (r["timestamp"], r["pageurl"])
    reach = {}
    for sid, vs in views.items():
        pages = [u for _, _, u in sorted((ts, vid, url) for vid, (ts, url) in vs.items())]
        for g, flow in goals.items():
            k = 0
            for url in pages:
                if k < len(flow) and url.startswith(flow[k]):
                    k += 1
            reach[(sid, g)] = k
    want = {}
    for g, flow in goals.items():
        for i, prefix in enumerate(flow, start=1):
            reached = sum(1 for (s, gg), k in reach.items() if gg == g and k >= i)
            dropped = sum(1 for (s, gg), k in reach.items() if gg == g and k == i) \
                if i < len(flow) else 0
            want[(g, i)] = (prefix, reached, dropped)
    got = {(r["goal_id"], r["step"]): (r["prefix"], r["reached"], r["dropped"])
           for r in funnels.funnel_drop_off(spark, sf001).collect()}
    assert got == want
