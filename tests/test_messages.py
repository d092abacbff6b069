"""Envelope and word jobs against DuckDB statements."""

from __future__ import annotations

import pytest

from clickrelay.plans import messages
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job, sql", [
    (messages.dedup_batch, messages.DEDUP_BATCH_SQL),
    (messages.message_columns, messages.MESSAGE_COLUMNS_SQL),
    (messages.preview, messages.PREVIEW_SQL),
    (messages.topic_progress, messages.TOPIC_PROGRESS_SQL),
    (messages.tokenize, messages.TOKENIZE_SQL),
    (messages.word_count_table, messages.WORD_COUNT_SQL),
    (messages.sliding_word_count_table, messages.SLIDING_WORD_COUNT_SQL),
])
def test_message_jobs_match_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)
