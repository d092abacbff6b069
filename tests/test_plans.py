"""Plan shapes: pushed filters, no Python or cartesian steps, partial aggregates first."""

from __future__ import annotations

import re

import pytest

from clickrelay.plans import clicks, funnels, messages, records


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_reaches_the_scan(spark, sf001):
    plan = physical(clicks.parse_clicks(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(topic,user_events\)", plan)


@pytest.mark.parametrize("job", [clicks.clicks_per_user, clicks.click_stat_upsert,
                                 messages.sliding_word_count_table, records.cell_sink,
                                 records.index_upsert], ids=lambda j: j.__name__)
def test_every_shuffle_follows_a_partial_aggregate(spark, sf001, job):
    lines = physical(job(spark, sf001)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            below = next(lines[j] for j in range(i + 1, len(lines)) if lines[j].strip())
            assert re.search(r"(Hash|Sort|ObjectHash)Aggregate\(keys?=", below), (line, below)


def test_funnel_statuses_gather_no_session(spark, sf001):
    plan = physical(funnels.funnel_all_goals(spark, sf001))
    assert "collect_list" not in plan


@pytest.mark.parametrize("job", [clicks.sliding_clicks, messages.sliding_word_count_table], ids=lambda j: j.__name__)
def test_sliding_windows_are_made_after_the_last_shuffle(spark, sf001, job):
    above = physical(job(spark, sf001)).split("explode(sequence(")[0]
    assert "Exchange" not in above
