"""Tests for edge cases in source freshness checks."""

from datetime import datetime, timedelta

from lakewright.plans.changes.feed import CDC_MESSAGES
from lakewright.plans.warehouse.freshness import FreshnessRule, check_freshness
from tests.compare import assert_same_rows
from tests.helpers import make_source_df

NOW = datetime(2025, 3, 10)
DAILY_FRESHNESS_RULE = FreshnessRule(
    CDC_MESSAGES, "msg_ts", timedelta(days=1), part="topic"
)


def test_stale_topic_fails_despite_fresh_topic_and_future_timestamp(spark):
    cutoff = NOW - DAILY_FRESHNESS_RULE.max_age
    topic_timestamps = [
        ("live", cutoff),
        ("silent", cutoff - timedelta(seconds=1)),
        ("silent", datetime(2099, 1, 1)),
    ]
    report_df = check_freshness(
        make_source_df(
            spark,
            CDC_MESSAGES,
            [{"topic": topic, "msg_ts": ts} for topic, ts in topic_timestamps],
        ),
        DAILY_FRESHNESS_RULE,
        NOW,
    )
    expected = [(None, 24, 1, True), ("live", 24, 0, True), ("silent", 24, 1, False)]
    assert_same_rows(report_df.drop("source", "newest"), expected)


def test_empty_source_fails_freshness_check(spark):
    report_df = check_freshness(
        make_source_df(spark, CDC_MESSAGES, []), DAILY_FRESHNESS_RULE, NOW
    )
    assert_same_rows(report_df, [("cdc_messages", None, None, None, 0, False)])
