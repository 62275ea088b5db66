"""Every job with SQL stating its result returns exactly what the SQL returns, on the
smallest scale and on the copy with NULLs, repeated rows and repeated keys."""

import pytest

from rivulet.jobs import events
from tests.oracle import assert_same

FLAGSHIP_SQL = """
SELECT * FROM (
  SELECT CAST(date_trunc('minute', ts) - k * INTERVAL 1 MINUTE AS TIMESTAMP) AS window_start,
         CAST(date_trunc('minute', ts) + (2 - k) * INTERVAL 1 MINUTE AS TIMESTAMP) AS window_end,
         event_type, count(*) AS "count"
  FROM events, (VALUES (0), (1)) AS t(k) WHERE ts IS NOT NULL GROUP BY ALL)
WHERE window_end <= (SELECT date_trunc('millisecond', max(ts)) - INTERVAL 10 MINUTE FROM events)
"""

CLICK_PURCHASE_SQL = """
SELECT c.user_id, c.event_id AS click_id, c.ts AS click_ts, p.event_id AS purchase_id, p.ts AS purchase_ts
FROM events c JOIN events p ON c.user_id = p.user_id AND p.ts >= c.ts AND p.ts <= c.ts + INTERVAL 1 HOUR
WHERE c.event_type = 'click' AND p.event_type = 'purchase'
"""


@pytest.mark.parametrize("which", ["small", "odd"])
def test_events_jobs_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(events.events_window_counts(spark, folder), folder, FLAGSHIP_SQL)
    assert_same(events.click_purchase_pairs(spark, folder), folder, CLICK_PURCHASE_SQL)
