"""Jobs reporting on routes, carriers and prices of the stored offers."""

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import stats
from offerlens.operators.requests import valid_requests
from offerlens.plans.reference_sql import OFFER_SEGMENTS, VALID_REQUESTS, with_ctes
from offerlens.sources.tables import search_requests, stored_offers

PRICED = with_ctes(OFFER_SEGMENTS) + """,
priced AS (SELECT * FROM summary WHERE price IS NOT NULL AND amount IS NOT NULL)
"""


def _priced(spark: SparkSession, tables_dir: str, *columns: str, keep=()) -> DataFrame:
    return stats.priced_summaries(stored_offers(spark, tables_dir), *columns, keep=keep)


def _routed(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return stats.route_summaries(stored_offers(spark, tables_dir), *columns)


def route_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, searches, lowest, highest and mean amount per route and currency."""
    return stats.route_price_stats(_priced(spark, tables_dir))


ROUTE_PRICE_STATS_SQL = PRICED + """
SELECT origin, destination, currency, count(*) AS offers, count(DISTINCT search_id) AS searches,
       min(amount) AS min_amount, max(amount) AS max_amount, sum(amount)::DOUBLE / count(*) AS avg_amount
FROM priced GROUP BY ALL
"""


def route_price_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median amount per route and currency."""
    return stats.route_price_median(_priced(spark, tables_dir))


ROUTE_PRICE_MEDIAN_SQL = PRICED + """
SELECT origin, destination, currency, count(*) AS offers,
       CAST(median(CAST(amount AS DECIMAL(18,3))) AS DECIMAL(18,3)) AS median_amount
FROM priced GROUP BY ALL
"""


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile amount per route and currency."""
    return stats.approx_price_quantiles(_priced(spark, tables_dir))


def cheapest_offers_per_route_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three cheapest offers per route, departure day and currency."""
    return stats.cheapest_offers_per_route_day(_priced(spark, tables_dir, "price", keep=["departure_date"]))


CHEAPEST_OFFERS_PER_ROUTE_DAY_SQL = PRICED + """,
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY origin, destination, departure_date, currency
                                    ORDER BY amount, search_id, offer_pos) AS INTEGER) AS rank
  FROM priced
)
SELECT origin, destination, departure_date, currency, rank, search_id, offer_pos, amount, price
FROM ranked WHERE rank <= 3
"""


def cheapest_per_carrier_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest amount per route, first-leg carrier and currency, with its offer."""
    return stats.cheapest_per_carrier_route(_priced(spark, tables_dir, "carrier"))


CHEAPEST_PER_CARRIER_ROUTE_SQL = PRICED + """
SELECT origin, destination, carrier, currency, count(*) AS offers, min(amount) AS min_amount,
       arg_min(search_id, (amount, search_id, offer_pos)) AS search_id,
       arg_min(offer_pos, (amount, search_id, offer_pos)) AS offer_pos
FROM priced WHERE carrier IS NOT NULL GROUP BY ALL
"""


def carrier_share_per_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each route's offers per first-leg carrier."""
    return stats.carrier_share_per_route(_routed(spark, tables_dir, "carrier"))


CARRIER_SHARE_PER_ROUTE_SQL = with_ctes(OFFER_SEGMENTS) + """
SELECT origin, destination, carrier, count(*) AS offers,
       count(*) / sum(count(*)) OVER (PARTITION BY origin, destination) AS share
FROM summary GROUP BY origin, destination, carrier
"""


def nonstop_share_per_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers, non-stop offers and their share per route."""
    return stats.nonstop_share_per_route(_routed(spark, tables_dir, "stops"))


NONSTOP_SHARE_PER_ROUTE_SQL = with_ctes(OFFER_SEGMENTS) + """
SELECT origin, destination, count(*) AS offers, count(*) FILTER (WHERE stops = 0) AS nonstop,
       count(*) FILTER (WHERE stops = 0) / count(*) AS share
FROM summary GROUP BY ALL
"""


def stops_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers per route and number of stops."""
    return stats.stops_distribution(_routed(spark, tables_dir, "stops"))


STOPS_DISTRIBUTION_SQL = with_ctes(OFFER_SEGMENTS) + """
SELECT origin, destination, stops, count(*) AS offers FROM summary GROUP BY ALL
"""


def departure_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers per route and local departure hour."""
    return stats.departure_hour_profile(_routed(spark, tables_dir, "departure"))


DEPARTURE_HOUR_PROFILE_SQL = with_ctes(OFFER_SEGMENTS) + """
SELECT origin, destination, CAST(substr(departure, 12, 2) AS INTEGER) AS hour, count(*) AS offers
FROM summary
WHERE regexp_full_match(departure, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
GROUP BY ALL
"""


def carrier_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes, searches and offers where each carrier operates the first leg."""
    return stats.carrier_route_counts(_routed(spark, tables_dir, "carrier"))


CARRIER_ROUTE_COUNTS_SQL = with_ctes(OFFER_SEGMENTS) + """
SELECT carrier, count(DISTINCT (origin, destination)) AS routes,
       count(DISTINCT search_id) AS searches, count(*) AS offers
FROM summary WHERE carrier IS NOT NULL GROUP BY carrier
"""


def multi_carrier_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers whose legs are operated by more than one carrier."""
    return stats.multi_carrier_offers(stored_offers(spark, tables_dir))


MULTI_CARRIER_OFFERS_SQL = with_ctes(OFFER_SEGMENTS) + """,
codes AS (
  SELECT search_id, offer_pos,
         list_sort(list_distinct(list(s.operating.carrierCode)
                                 FILTER (WHERE s.operating.carrierCode IS NOT NULL))) AS carrier_list
  FROM seg WHERE id IS NOT NULL GROUP BY search_id, offer_pos
)
SELECT search_id, offer_pos, CAST(len(carrier_list) AS INTEGER) AS carriers, carrier_list
FROM codes WHERE len(carrier_list) >= 2
"""


def route_demand_supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route: valid requests, requests a stored search answers, stored searches
    and offers."""
    return stats.route_demand_supply(valid_requests(search_requests(spark, tables_dir)),
                                     stored_offers(spark, tables_dir))


ROUTE_DEMAND_SUPPLY_SQL = with_ctes(VALID_REQUESTS) + """,
searched AS (SELECT DISTINCT origin, destination, departure_date, adults FROM flight_offers),
demand AS (
  SELECT origin, destination, count(*) AS requests,
         count(*) FILTER (WHERE s.origin IS NOT NULL) AS answered
  FROM valid_requests r
  LEFT JOIN searched s USING (origin, destination, departure_date, adults)
  GROUP BY ALL
),
supply AS (
  SELECT origin, destination, count(DISTINCT search_id) AS searches,
         count(DISTINCT (search_id, offer_pos)) AS offers
  FROM flight_offers GROUP BY ALL
)
SELECT coalesce(d.origin, s.origin) AS origin, coalesce(d.destination, s.destination) AS destination,
       coalesce(requests, 0) AS requests, coalesce(answered, 0) AS answered,
       coalesce(searches, 0) AS searches, coalesce(offers, 0) AS offers,
       CASE WHEN coalesce(requests, 0) > 0 THEN answered / requests END AS answered_share
FROM demand d FULL JOIN supply s ON d.origin = s.origin AND d.destination = s.destination
"""


def cheapest_fare_by_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest fare per search by how many days ahead of departure it was fetched."""
    return stats.cheapest_fare_by_lead_time(stored_offers(spark, tables_dir))


CHEAPEST_FARE_BY_LEAD_TIME_SQL = PRICED + """,
cheapest AS (
  SELECT search_id, currency, departure_date - CAST(fetched_at AS DATE) AS lead,
         min(amount) AS cheapest
  FROM priced GROUP BY search_id, currency, departure_date, fetched_at
),
bucketed AS (
  SELECT *, CASE WHEN lead BETWEEN 0 AND 6 THEN '0-6' WHEN lead BETWEEN 7 AND 13 THEN '7-13'
                 WHEN lead BETWEEN 14 AND 29 THEN '14-29' WHEN lead BETWEEN 30 AND 59 THEN '30-59'
                 WHEN lead BETWEEN 60 AND 119 THEN '60-119' WHEN lead >= 120 THEN '120+' END AS bucket
  FROM cheapest
)
SELECT bucket, currency, count(*) AS searches, min(cheapest) AS min_amount,
       CAST(median(CAST(cheapest AS DECIMAL(18,3))) AS DECIMAL(18,3)) AS median_cheapest
FROM bucketed WHERE bucket IS NOT NULL GROUP BY bucket, currency
"""
