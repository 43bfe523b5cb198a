"""Test that prefiltering and schema pruning reduce event feed parsing without losing data."""

import pytest

from scenebook.sources import event_feed
from scenebook.states import FINAL_STATUSES
from tests.support import physical_plan, values

# Synthetic event lines, some intentionally malformed.
EVENT_JSON_LINES = [
    '{"id": "plain", "time": "2025-02-01T00:00:00Z", "detail": {"status": "SUCCEEDED"}}',
    r'{"id": "escaped", "time": "2025-02-01T00:00:00Z", "detail": {"status": "F\u0041ILED"}}',
    '{"id": "active", "time": "2025-02-01T00:00:00Z", "detail": {"status": "RUNNING"}}',
    '{"id": "odd", "time": "2025-02-01T00:00:00Z", "detail": 7, "resources": {}}',
    '{"id": "timeless", "time": "soon"}',
    '{"id": "FAILED',
    "[]",
    " ",
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame([(line,) for line in EVENT_JSON_LINES], "value string")


def test_prefilter_keeps_only_candidate_terminal_events(lines):
    events_df = event_feed.events(
        event_feed.parse_lines(event_feed.prefilter_by_keywords(lines, FINAL_STATUSES))
    )
    assert values(events_df, "event_id", "detail.status") == [
        ("escaped", "FAILED"),
        ("plain", "SUCCEEDED"),
    ]


def test_pruned_schema_rejects_same_lines_as_full_schema(lines):
    pruned_rejects_df, full_rejects_df = (
        event_feed.rejected(event_feed.parse_lines(lines, schema))
        for schema in (event_feed.IDENTITY_SCHEMA, event_feed.FEED_SCHEMA)
    )
    assert values(pruned_rejects_df, "line", "reason") == values(
        full_rejects_df, "line", "reason"
    )
    assert values(pruned_rejects_df, "line") == sorted(EVENT_JSON_LINES[4:7])
    assert "jobQueue" not in physical_plan(pruned_rejects_df)
