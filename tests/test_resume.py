"""Streams stopped partway and started again end equal to the table jobs."""

from __future__ import annotations

import pytest

from barsignals.plans import jobs, resume
from tests.compare import assert_same_rows

# restart run -> (table job it must end equal to, key of one row)
RESTARTS = {
    "resume_stream_summarise": ("summarise_price_topics", ["symbol", "batch_id"]),
    "resume_stream_signals": ("advise_stats_topic", ["symbol", "poll_id"]),
}


@pytest.mark.parametrize("name", sorted(RESTARTS))
def test_restart_ends_equal_to_table_job(spark, small, name):
    table_job, key = RESTARTS[name]
    expected = getattr(jobs, table_job)(spark, small).toPandas()
    actual = getattr(resume, name)(spark, small).toPandas()
    cols = [c for c in expected.columns if c in actual.columns]
    assert set(key) <= set(cols)
    assert_same_rows(expected[cols].copy(), actual[cols].copy(), key)
