"""Jobs over browser sessions: result tables built by clicks, and click reports."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import journeys, sessions, summary
from offerlens.operators.requests import valid_requests
from offerlens.plans.reference_sql import OFFER_SEGMENTS, VALID_REQUESTS, with_ctes
from offerlens.sources import tables


def _summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.summarize_offers_by_search(tables.stored_offers(spark, tables_dir))


def append_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session's result table: every search it ran, appended in click order."""
    return sessions.append_results(tables.view_actions(spark, tables_dir),
                                   _summaries(spark, tables_dir))


SEARCH_CLICKS = """
clicks AS (
  SELECT session_id, search_id,
         CAST(row_number() OVER (PARTITION BY session_id ORDER BY action_at, action_id) - 1
              AS INTEGER) AS batch_pos
  FROM (SELECT DISTINCT session_id, action_id, action_at, search_id FROM view_actions
        WHERE action = 'search' AND search_id IS NOT NULL)
)
"""

APPEND_RESULTS_SQL = with_ctes(OFFER_SEGMENTS, SEARCH_CLICKS) + """
SELECT c.session_id,
       CAST(row_number() OVER (PARTITION BY c.session_id ORDER BY c.batch_pos, s.offer_pos) - 1
            AS INTEGER) AS row_pos,
       c.batch_pos, s.search_id, s.offer_id, s.offer_pos, s.departure, s.arrival, s.carrier,
       s.stops, s.price
FROM clicks c JOIN summary s USING (search_id)
"""


def session_page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and pages of ten in each session's accumulated result table."""
    return sessions.session_page_counts(
        tables.view_actions(spark, tables_dir),
        summary.summary_columns(tables.stored_offers(spark, tables_dir)))


SESSION_PAGE_COUNTS_SQL = with_ctes(OFFER_SEGMENTS, SEARCH_CLICKS) + """,
searches AS (SELECT DISTINCT * FROM view_actions WHERE action = 'search'),
sizes AS (SELECT search_id, count(*) AS n FROM summary GROUP BY search_id)
SELECT session_id, count(*) AS searches, CAST(sum(coalesce(n, 0)) AS BIGINT) AS rows,
       CAST(ceil(sum(coalesce(n, 0)) / 10) AS BIGINT) AS pages
FROM searches LEFT JOIN sizes USING (search_id)
GROUP BY session_id
"""


def column_visibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which result columns each session finally shows."""
    return sessions.column_visibility(tables.view_actions(spark, tables_dir))


COLUMN_VISIBILITY_SQL = """
WITH a AS (SELECT DISTINCT * FROM view_actions),
s AS (SELECT DISTINCT session_id FROM a),
c AS (SELECT * FROM range(5) t(column_index)),
t AS (SELECT session_id, column_index, count(*) AS toggles FROM a
      WHERE action = 'toggle' AND column_index BETWEEN 0 AND 4 GROUP BY ALL)
SELECT s.session_id, CAST(c.column_index AS INTEGER) AS column_index,
       coalesce(t.toggles, 0) % 2 = 0 AS visible, coalesce(t.toggles, 0) AS toggles
FROM s CROSS JOIN c
LEFT JOIN t ON t.session_id = s.session_id AND t.column_index = c.column_index
"""


def session_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: sessions that searched, sorted, paged and changed columns."""
    return sessions.session_funnel_daily(tables.view_actions(spark, tables_dir))


SESSION_FUNNEL_DAILY_SQL = """
WITH s AS (
  SELECT session_id, CAST(min(action_at) AS DATE) AS day,
         bool_or(action = 'search') AS se, bool_or(action = 'sort') AS so,
         bool_or(action IN ('next', 'prev')) AS pa, bool_or(action = 'toggle') AS tg
  FROM view_actions GROUP BY session_id
)
SELECT day, count(*) AS sessions, count(*) FILTER (WHERE se) AS searched,
       count(*) FILTER (WHERE so) AS sorted, count(*) FILTER (WHERE pa) AS paged,
       count(*) FILTER (WHERE tg) AS toggled
FROM s GROUP BY day
"""


def sort_click_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sort clicks and sessions per column index."""
    return sessions.sort_click_stats(tables.view_actions(spark, tables_dir))


SORT_CLICK_STATS_SQL = """
SELECT column_index, count(*) AS sorts, count(DISTINCT session_id) AS sessions
FROM (SELECT DISTINCT * FROM view_actions WHERE action = 'sort')
GROUP BY column_index
"""


def replay_table_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page of results each session finally shows after replaying its clicks."""
    return sessions.replay_table_view(tables.view_actions(spark, tables_dir),
                                      _summaries(spark, tables_dir))


def search_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid request from the form to the screen, and what its user did next."""
    return journeys.search_journeys(
        valid_requests(tables.search_requests(spark, tables_dir)), tables.stored_offers(spark, tables_dir),
        tables.offer_responses(spark, tables_dir), tables.view_actions(spark, tables_dir))


SEARCH_JOURNEYS_SQL = with_ctes(VALID_REQUESTS, OFFER_SEGMENTS) + """,
answers AS (
  SELECT request_id, search_id, fetched_at AS came_at FROM flight_offers WHERE request_id IS NOT NULL
  UNION ALL
  SELECT request_id, search_id, received_at FROM offer_responses WHERE request_id IS NOT NULL
),
clicks AS (SELECT DISTINCT session_id, action_id, action_at, action, search_id FROM view_actions),
shown AS (
  SELECT r.request_id, r.session_id, c.action_at, c.action_id, c.search_id
  FROM valid_requests r JOIN clicks c ON c.session_id = r.session_id AND c.action = 'search'
  WHERE EXISTS (SELECT 1 FROM answers a WHERE a.request_id = r.request_id AND a.search_id = c.search_id)
  QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY c.action_at, c.action_id) = 1
),
ends AS (
  SELECT *, (SELECT min((c.action_at, c.action_id)) FROM clicks c
             WHERE c.session_id = s.session_id AND c.action = 'search'
               AND (c.action_at, c.action_id) > (s.action_at, s.action_id)) AS until
  FROM shown s
)
SELECT r.request_id, r.session_id, r.requested_at,
       (SELECT min(came_at) FROM answers a WHERE a.request_id = r.request_id) AS responded_at,
       e.action_at AS shown_at, e.search_id,
       CASE WHEN e.search_id IS NOT NULL
            THEN (SELECT count(*) FROM summary s WHERE s.search_id = e.search_id) END AS offers,
       CASE WHEN e.search_id IS NOT NULL
            THEN (SELECT count(*) FROM clicks c WHERE c.session_id = e.session_id AND c.action <> 'search'
                    AND (c.action_at, c.action_id) > (e.action_at, e.action_id)
                    AND (e.until IS NULL OR (c.action_at, c.action_id) < e.until)) END AS follow_ups
FROM valid_requests r LEFT JOIN ends e USING (request_id)
"""
