"""Jobs over the search-form log, alone or against stored and pending offers."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from offerlens.operators import requests as req
from offerlens.operators import search
from offerlens.plans.reference_sql import OFFER_SEGMENTS, VALID_REQUESTS, with_ctes
from offerlens.sources import tables
from offerlens.storage import run_folder


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return req.valid_requests(tables.search_requests(spark, tables_dir))


def validate_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalised search-form entries with the first failing check; invalid ones are set apart."""
    return req.quarantine_requests(tables.search_requests(spark, tables_dir),
                                   out_dir or run_folder(spark, "validate_requests"))


VALIDATE_REQUESTS_SQL = with_ctes(VALID_REQUESTS) + """
SELECT request_id, session_id, requested_at, origin, destination, departure_date, adults,
       reason IS NULL AS valid, reason
FROM checked
"""


def match_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid request paired with every stored offer for its values."""
    return search.match_requests(_valid(spark, tables_dir),
                                 tables.stored_offers(spark, tables_dir))


MATCH_REQUESTS_SQL = with_ctes(VALID_REQUESTS) + """
SELECT DISTINCT r.request_id, o.search_id, o.offer_pos
FROM valid_requests r
JOIN flight_offers o USING (origin, destination, departure_date, adults)
"""


def answer_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First page of the newest stored search for every valid request."""
    return search.answer_requests(_valid(spark, tables_dir),
                                  tables.stored_offers(spark, tables_dir))


ANSWER_REQUESTS_SQL = with_ctes(VALID_REQUESTS, OFFER_SEGMENTS) + """,
searches AS (
  SELECT DISTINCT search_id, fetched_at, origin, destination, departure_date, adults
  FROM flight_offers
),
newest AS (
  SELECT origin, destination, departure_date, adults,
         arg_max(search_id, (fetched_at, search_id)) AS search_id
  FROM searches GROUP BY ALL
),
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY search_id ORDER BY offer_pos) - 1 AS INTEGER)
            AS row_pos
  FROM summary
)
SELECT r.request_id, n.row_pos, n.search_id, n.offer_id, n.offer_pos, n.departure, n.arrival,
       n.carrier, n.stops, n.price
FROM valid_requests r
JOIN newest w USING (origin, destination, departure_date, adults)
JOIN numbered n ON n.search_id = w.search_id
WHERE n.row_pos < 10
"""


def requests_without_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests that nothing stored or pending answers yet."""
    return req.requests_without_offers(_valid(spark, tables_dir),
                                       tables.stored_offers(spark, tables_dir),
                                       tables.offer_responses(spark, tables_dir))


REQUESTS_WITHOUT_OFFERS_SQL = with_ctes(VALID_REQUESTS) + """
SELECT request_id, requested_at, origin, destination, departure_date, adults
FROM valid_requests
WHERE request_id NOT IN (SELECT request_id FROM flight_offers WHERE request_id IS NOT NULL)
  AND request_id NOT IN (SELECT request_id FROM offer_responses WHERE request_id IS NOT NULL)
"""


def fetch_coverage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request day: valid requests stored, pending, or unanswered."""
    return req.fetch_coverage_daily(_valid(spark, tables_dir),
                                    tables.stored_offers(spark, tables_dir),
                                    tables.offer_responses(spark, tables_dir))


FETCH_COVERAGE_DAILY_SQL = with_ctes(VALID_REQUESTS) + """,
marked AS (
  SELECT CAST(requested_at AS DATE) AS day,
         request_id IN (SELECT request_id FROM flight_offers WHERE request_id IS NOT NULL) AS s,
         request_id IN (SELECT request_id FROM offer_responses WHERE request_id IS NOT NULL) AS p
  FROM valid_requests
)
SELECT day, count(*) AS requests, count(*) FILTER (WHERE s) AS stored,
       count(*) FILTER (WHERE NOT s AND p) AS pending,
       count(*) FILTER (WHERE NOT s AND NOT p) AS unanswered
FROM marked GROUP BY day
"""


def search_volume_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests and distinct sessions per request day and route."""
    return req.search_volume_daily(_valid(spark, tables_dir))


SEARCH_VOLUME_DAILY_SQL = with_ctes(VALID_REQUESTS) + """
SELECT CAST(requested_at AS DATE) AS day, origin, destination, count(*) AS requests,
       count(DISTINCT session_id) AS sessions
FROM valid_requests GROUP BY ALL
"""


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most requested routes."""
    return req.top_routes(_valid(spark, tables_dir))


TOP_ROUTES_SQL = with_ctes(VALID_REQUESTS) + """,
per_route AS (SELECT origin, destination, count(*) AS requests FROM valid_requests GROUP BY ALL),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY requests DESC, origin, destination) AS INTEGER) AS rank,
         origin, destination, requests
  FROM per_route
)
SELECT * FROM ranked WHERE rank <= 10
"""


def lead_time_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests by how many days ahead of departure they were made."""
    return req.lead_time_histogram(_valid(spark, tables_dir))


LEAD_TIME_HISTOGRAM_SQL = with_ctes(VALID_REQUESTS) + """,
leads AS (SELECT departure_date - CAST(requested_at AS DATE) AS lead FROM valid_requests),
buckets(bucket, lo, hi) AS (
  VALUES ('0-6', 0, 6), ('7-13', 7, 13), ('14-29', 14, 29), ('30-59', 30, 59),
         ('60-119', 60, 119), ('120+', 120, 1000000000)
)
SELECT bucket, count(lead) AS requests
FROM buckets LEFT JOIN leads ON lead BETWEEN lo AND hi
GROUP BY bucket
"""


def session_search_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: requests sent and valid, routes, first and last request time."""
    return req.session_search_counts(
        req.validate_requests(tables.search_requests(spark, tables_dir)))


SESSION_SEARCH_COUNTS_SQL = with_ctes(VALID_REQUESTS) + """
SELECT session_id, count(*) AS requests, count(*) FILTER (WHERE reason IS NULL) AS valid_requests,
       count(DISTINCT CASE WHEN reason IS NULL THEN origin || '/' || destination END) AS routes,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM checked GROUP BY session_id
"""


def repeat_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests repeating the same search of the session within an hour."""
    return req.repeat_searches(_valid(spark, tables_dir))


REPEAT_SEARCHES_SQL = with_ctes(VALID_REQUESTS) + """,
prev AS (
  SELECT request_id, session_id, requested_at,
         lag(request_id) OVER w AS previous_request_id,
         lag(requested_at) OVER w AS previous_at
  FROM valid_requests
  WINDOW w AS (PARTITION BY session_id, origin, destination, departure_date, adults
               ORDER BY requested_at, request_id)
)
SELECT request_id, session_id, previous_request_id,
       (epoch_us(requested_at) - epoch_us(previous_at)) / 1e6 AS gap_seconds
FROM prev
WHERE previous_request_id IS NOT NULL
  AND epoch_us(requested_at) - epoch_us(previous_at) <= 3600000000
"""


def response_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request day: median, 90th percentile and largest delay to first response."""
    return req.response_delay_percentiles(_valid(spark, tables_dir),
                                          tables.stored_offers(spark, tables_dir),
                                          tables.offer_responses(spark, tables_dir))


RESPONSE_DELAY_PERCENTILES_SQL = with_ctes(VALID_REQUESTS) + """,
responses AS (
  SELECT request_id, fetched_at AS responded_at FROM flight_offers
  UNION ALL SELECT request_id, received_at FROM offer_responses
),
firsts AS (SELECT request_id, min(responded_at) AS first_at FROM responses GROUP BY request_id),
delays AS (
  SELECT CAST(requested_at AS DATE) AS day,
         (epoch_us(first_at) - epoch_us(requested_at)) / 1e6 AS delay
  FROM valid_requests JOIN firsts USING (request_id)
)
SELECT day, count(*) AS requests,
       quantile_disc(delay, 0.5) AS p50_seconds, quantile_disc(delay, 0.9) AS p90_seconds,
       max(delay) AS max_seconds
FROM delays GROUP BY day
"""


def approx_distinct_sessions_per_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sessions per route, within about 1% (HyperLogLog++)."""
    # the sketch ignores copies, so they needn't be removed first
    checked = req.check_requests(tables.search_requests(spark, tables_dir))
    return req.approx_distinct_sessions_per_route(checked.where("valid"))


def orphan_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored searches whose request is null or missing from the search log."""
    offers = tables.stored_offers(spark, tables_dir)
    logged = tables.search_requests(spark, tables_dir).select("request_id")
    per_search = (offers.select("search_id", "request_id", "offer_pos").distinct()
                  .groupBy("search_id", "request_id")
                  .agg(F.count(F.lit(1)).alias("offers")))
    return per_search.join(logged.distinct(), "request_id", "left_anti").select(
        "search_id", "request_id", "offers")


ORPHAN_SEARCHES_SQL = """
SELECT search_id, request_id, count(DISTINCT offer_pos) AS offers
FROM flight_offers
WHERE request_id IS NULL OR request_id NOT IN (SELECT request_id FROM search_requests)
GROUP BY search_id, request_id
"""


def latest_search_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest stored search of every request, and how many searches it had."""
    return search.latest_search_per_request(tables.stored_offers(spark, tables_dir))


LATEST_SEARCH_PER_REQUEST_SQL = """
WITH s AS (SELECT DISTINCT request_id, search_id, fetched_at FROM flight_offers
           WHERE request_id IS NOT NULL)
SELECT request_id, arg_max(search_id, (fetched_at, search_id)) AS search_id,
       max(fetched_at) AS fetched_at, count(*) AS searches
FROM s GROUP BY request_id
"""


def refresh_candidates(spark: SparkSession, tables_dir: str, as_of=None,
                       max_age_hours: float = 24.0) -> DataFrame:
    """Stored results older than ``max_age_hours`` at ``as_of`` (default: the
    newest fetch time in the table)."""
    offers = tables.stored_offers(spark, tables_dir)
    if as_of is None:
        as_of = offers.agg(F.max("fetched_at")).first()[0]
    return search.refresh_candidates(offers, as_of, max_age_hours).select(
        "origin", "destination", "departure_date", "adults", "search_id", "fetched_at",
        "age_hours")


REFRESH_CANDIDATES_SQL = """
WITH cutoff AS (SELECT max(fetched_at) AS t FROM flight_offers),
s AS (
  SELECT DISTINCT search_id, fetched_at, origin, destination, departure_date, adults
  FROM flight_offers, cutoff
  WHERE fetched_at <= t AND departure_date >= CAST(t AS DATE)
),
newest AS (
  SELECT origin, destination, departure_date, adults,
         arg_max(search_id, (fetched_at, search_id)) AS search_id, max(fetched_at) AS fetched_at
  FROM s GROUP BY ALL
)
SELECT origin, destination, departure_date, adults, search_id, fetched_at,
       (epoch_us(t) - epoch_us(fetched_at)) / 3.6e9 AS age_hours
FROM newest, cutoff
WHERE (epoch_us(t) - epoch_us(fetched_at)) / 3.6e9 > 24
"""


def price_change_between_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest EUR offer of each refetch compared with the fetch before it."""
    return search.price_change_between_fetches(tables.stored_offers(spark, tables_dir))


PRICE_CHANGE_BETWEEN_FETCHES_SQL = with_ctes(OFFER_SEGMENTS) + """,
s AS (SELECT DISTINCT request_id, search_id, fetched_at FROM flight_offers
      WHERE request_id IS NOT NULL),
eur AS (SELECT search_id, min(amount) AS min_eur FROM summary
        WHERE currency = 'EUR' AND price IS NOT NULL GROUP BY search_id),
seq AS (
  SELECT s.request_id, s.search_id, eur.min_eur,
         lag(s.search_id) OVER w AS previous_search_id,
         lag(eur.min_eur) OVER w AS previous_min_eur
  FROM s LEFT JOIN eur USING (search_id)
  WINDOW w AS (PARTITION BY s.request_id ORDER BY s.fetched_at, s.search_id)
)
SELECT request_id, search_id, previous_search_id, min_eur, previous_min_eur,
       min_eur - previous_min_eur AS change
FROM seq WHERE previous_search_id IS NOT NULL
"""


def related_routes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each route, the routes that the same sessions search."""
    # sessions are counted once for each route, so copies of requests needn't be removed first
    return req.related_routes(req.check_requests(tables.search_requests(spark, tables_dir)).where("valid"), k)


RELATED_ROUTES_SQL = with_ctes(VALID_REQUESTS) + """,
searched AS (SELECT DISTINCT session_id, origin, destination FROM valid_requests),
sizes AS (SELECT origin, destination, count(*) AS size FROM searched GROUP BY ALL),
pairs AS (
  SELECT a.origin, a.destination, b.origin AS related_origin, b.destination AS related_destination, count(*) AS sessions
  FROM searched a JOIN searched b ON a.session_id = b.session_id AND (a.origin, a.destination) <> (b.origin, b.destination)
  GROUP BY ALL
),
shares AS (
  SELECT p.*, p.sessions / (s.size + r.size - p.sessions) AS share
  FROM pairs p JOIN sizes s USING (origin, destination)
  JOIN sizes r ON r.origin = p.related_origin AND r.destination = p.related_destination
)
SELECT origin, destination,
       CAST(row_number() OVER (PARTITION BY origin, destination ORDER BY share DESC, sessions DESC,
                               related_origin, related_destination) AS INTEGER) AS rank,
       related_origin, related_destination, sessions, share
FROM shares QUALIFY rank <= 10
"""
