"""Jobs over the stored offer table: summaries, flat tables, ordering, payloads."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from offerlens.functions import amount
from offerlens.operators import flatten, ordering, presentation, search, summary
from offerlens.plans.reference_sql import OFFER_SEGMENTS, with_ctes
from offerlens.sources.tables import stored_offers

SUMMARY_COLUMNS = summary.SUMMARY
PAGE_COLUMNS = ["search_id", "row_pos", "offer_id", "offer_pos", "departure", "arrival",
                "carrier", "stops", "price"]


def _summaries(spark: SparkSession, tables_dir: str, keep=(), **extra) -> DataFrame:
    """Summaries clustered by search, for the per-search ordering jobs."""
    return summary.summarize_offers_by_search(stored_offers(spark, tables_dir), keep, **extra)


def summarize_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored offer reduced to one summary row."""
    return summary.summarize_offers(stored_offers(spark, tables_dir)).select(*SUMMARY_COLUMNS)


SUMMARIZE_OFFERS_SQL = with_ctes(OFFER_SEGMENTS) + """
SELECT search_id, offer_id, offer_pos, departure, arrival, carrier, stops, price FROM summary
"""


def summarize_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary through the flat path, pooling offers that share an id."""
    return summary.summarize_segments(stored_offers(spark, tables_dir)).select(*SUMMARY_COLUMNS)


SUMMARIZE_SEGMENTS_SQL = with_ctes(OFFER_SEGMENTS) + """,
pool AS (
  SELECT search_id, id,
         min(s.departure['at']) AS departure, max(s.arrival['at']) AS arrival,
         first(s.operating.carrierCode ORDER BY offer_pos, ip, sp) AS carrier,
         count(*) - 1 AS stops
  FROM seg WHERE id IS NOT NULL GROUP BY search_id, id
)
SELECT o.search_id, o.id AS offer_id, o.offer_pos, p.departure, p.arrival, p.carrier,
       p.stops, o.price.grandTotal || o.price.currency AS price
FROM offers o JOIN pool p ON o.search_id = p.search_id AND o.id = p.id
"""


def offer_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat price table: key and price label of every stored offer."""
    return flatten.offer_prices(stored_offers(spark, tables_dir))


OFFER_PRICES_SQL = with_ctes(OFFER_SEGMENTS) + """
SELECT search_id, id AS offer_id, offer_pos, price.grandTotal || price.currency AS price
FROM offers
"""


def itinerary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per itinerary with its position and segment list size."""
    return flatten.itinerary_table(stored_offers(spark, tables_dir))


ITINERARY_TABLE_SQL = with_ctes(OFFER_SEGMENTS) + """
SELECT search_id, id AS offer_id, offer_pos, CAST(ip - 1 AS INTEGER) AS itinerary_pos,
       CAST(len(itineraries[ip].segments) AS INTEGER) AS segment_count
FROM itin
"""


def segment_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat segment table: one row per leg with carrier and leg times."""
    return flatten.segment_table(stored_offers(spark, tables_dir))


SEGMENT_TABLE_SQL = with_ctes(OFFER_SEGMENTS) + """
SELECT search_id, id AS offer_id, offer_pos, CAST(ip - 1 AS INTEGER) AS itinerary_pos,
       CAST(sp - 1 AS INTEGER) AS segment_pos, s.operating.carrierCode AS carrier,
       s.departure['at'] AS departure, s.arrival['at'] AS arrival
FROM seg
"""


def dedupe_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search and offer id, the first offer in the response."""
    return summary.dedupe_offers(stored_offers(spark, tables_dir))


DEDUPE_OFFERS_SQL = """
SELECT search_id, min(offer_pos) AS offer_pos, id AS offer_id
FROM flight_offers GROUP BY search_id, id
"""


def duplicate_offer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer ids held by more than one offer of a response."""
    return summary.duplicate_offer_ids(stored_offers(spark, tables_dir))


DUPLICATE_OFFER_IDS_SQL = """
SELECT search_id, id AS offer_id, count(DISTINCT offer_pos) AS offers,
       min(offer_pos) AS first_pos, max(offer_pos) AS last_pos
FROM flight_offers WHERE id IS NOT NULL
GROUP BY search_id, id HAVING count(DISTINCT offer_pos) >= 2
"""


def offer_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search, counts of the defects that drop offers or values."""
    return summary.offer_quality_report(stored_offers(spark, tables_dir))


OFFER_QUALITY_REPORT_SQL = with_ctes(OFFER_SEGMENTS) + """,
entries AS (SELECT search_id, offer_pos, count(*) AS n FROM seg GROUP BY search_id, offer_pos),
firsts AS (
  SELECT search_id, offer_pos, first(s.operating.carrierCode ORDER BY ip, sp) AS carrier
  FROM seg GROUP BY search_id, offer_pos
),
flags AS (
  SELECT o.search_id, o.offer_pos, o.id,
         coalesce(e.n, 0) = 0 AS no_segments,
         (o.price.grandTotal || o.price.currency) IS NULL AS null_price,
         f.carrier IS NULL AS null_carrier,
         o.id IS NOT NULL AND count(*) FILTER (WHERE o.id IS NOT NULL)
             OVER (PARTITION BY o.search_id, o.id) > 1 AS shared
  FROM offers o
  LEFT JOIN entries e USING (search_id, offer_pos)
  LEFT JOIN firsts f USING (search_id, offer_pos)
),
stored AS (SELECT search_id, count(*) AS rows FROM flight_offers GROUP BY search_id)
SELECT search_id, s.rows, count(*) AS offers, s.rows - count(*) AS repeated_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_ids,
       count(*) FILTER (WHERE shared) AS repeated_ids,
       count(*) FILTER (WHERE no_segments) AS no_segments,
       count(*) FILTER (WHERE null_price) AS null_prices,
       count(*) FILTER (WHERE id IS NOT NULL AND NOT no_segments AND null_carrier) AS null_carriers,
       count(*) FILTER (WHERE id IS NOT NULL AND NOT no_segments) AS summarised
FROM flags JOIN stored s USING (search_id)
GROUP BY search_id, s.rows
"""


def busiest_search_values(offers: DataFrame):
    """(origin, destination, departure_date, adults) with the most stored rows.

    Used to give the route-and-date jobs a request that exists in the data;
    returns one small row to the driver.
    """
    keys = ["origin", "destination", "departure_date", "adults"]
    row = (offers.groupBy(*keys).count()
           .orderBy(F.col("count").desc(), *[F.col(k).asc() for k in keys])
           .first())
    return None if row is None else (row.origin, row.destination, row.departure_date, row.adults)


def filter_offers(spark: SparkSession, tables_dir: str, origin: str | None = None,
                  destination: str | None = None, departure_date=None,
                  adults: int = 1) -> DataFrame:
    """Stored offers of one route, date and traveller count.

    Without parameters the busiest route and date of the table is used.
    """
    offers = stored_offers(spark, tables_dir)
    if origin is None:
        found = busiest_search_values(offers)
        if found is None:
            return (offers.where(F.lit(False))
                    .select("search_id", "offer_pos", F.col("id").alias("offer_id")))
        origin, destination, departure_date, adults = found
    return (search.filter_offers(offers, origin, destination, departure_date, adults)
            .select("search_id", "offer_pos", F.col("id").alias("offer_id")))


BUSIEST_SEARCH_VALUES = """
busiest AS (
  SELECT origin, destination, departure_date, adults FROM flight_offers
  GROUP BY ALL ORDER BY count(*) DESC, origin, destination, departure_date, adults LIMIT 1
)
"""

FILTER_OFFERS_SQL = with_ctes(BUSIEST_SEARCH_VALUES) + """
SELECT search_id, offer_pos, id AS offer_id
FROM flight_offers JOIN busiest USING (origin, destination, departure_date, adults)
"""


def search_flights(spark: SparkSession, tables_dir: str, origin: str | None = None,
                   destination: str | None = None, departure_date=None, adults: int = 1,
                   sort_by: str | None = "price", ascending: bool = True,
                   page: int = 1) -> DataFrame:
    """A route, date and traveller count in; one sorted page per matching search out.

    Without a route the busiest route and date of the table is used.
    """
    offers = stored_offers(spark, tables_dir)
    if origin is None:
        found = busiest_search_values(offers)
        if found is not None:
            origin, destination, departure_date, adults = found
    return search.search_flights(offers, origin, destination, departure_date, adults,
                                 sort_by=sort_by, ascending=ascending, page=page
                                 ).select(*PAGE_COLUMNS)


SEARCH_FLIGHTS_SQL = with_ctes(BUSIEST_SEARCH_VALUES, OFFER_SEGMENTS) + """,
numbered AS (
  SELECT s.search_id,
         CAST(row_number() OVER (PARTITION BY s.search_id
              ORDER BY lower(coalesce(s.price, 'null')), s.offer_pos) - 1 AS INTEGER) AS row_pos,
         s.offer_id, s.offer_pos, s.departure, s.arrival, s.carrier, s.stops, s.price
  FROM summary s JOIN busiest USING (origin, destination, departure_date, adults)
)
SELECT * FROM numbered WHERE row_pos < 10
"""


def sort_results(spark: SparkSession, tables_dir: str, column: str = "price",
                 ascending: bool = True) -> DataFrame:
    """Each search's summaries numbered by one column as lower-cased text."""
    return ordering.sort_results(_summaries(spark, tables_dir), column, ascending
                                 ).select(*PAGE_COLUMNS)


def _text_key_sql(column: str) -> str:
    return f"lower(coalesce(CAST({column} AS VARCHAR), 'null'))"


def sort_results_sql(column: str = "price", ascending: bool = True) -> str:
    """Reference SQL of :func:`sort_results` for one column and direction."""
    direction = "ASC" if ascending else "DESC"
    return with_ctes(OFFER_SEGMENTS) + f"""
SELECT search_id,
       CAST(row_number() OVER (PARTITION BY search_id
            ORDER BY {_text_key_sql(column)} {direction}, offer_pos) - 1 AS INTEGER) AS row_pos,
       offer_id, offer_pos, departure, arrival, carrier, stops, price
FROM summary
"""


SORT_RESULTS_SQL = sort_results_sql("price", True)


def sort_results_typed(spark: SparkSession, tables_dir: str, column: str = "price",
                       ascending: bool = True) -> DataFrame:
    """Each search's summaries numbered by value: numbers, currency and amount."""
    rows = _summaries(spark, tables_dir, currency=F.col("price.currency"),
                      amount=amount("price"))
    return ordering.sort_results_typed(rows, column, ascending).select(*PAGE_COLUMNS)


SORT_RESULTS_TYPED_SQL = with_ctes(OFFER_SEGMENTS) + """
SELECT search_id,
       CAST(row_number() OVER (PARTITION BY search_id
            ORDER BY price IS NULL, currency ASC NULLS LAST, amount ASC NULLS LAST,
                     offer_pos) - 1 AS INTEGER) AS row_pos,
       offer_id, offer_pos, departure, arrival, carrier, stops, price
FROM summary
"""


def toggle_sort(spark: SparkSession, tables_dir: str, column: str = "price") -> DataFrame:
    """One header click per search: ascending unless already ascending."""
    return ordering.toggle_sort(_summaries(spark, tables_dir), column).select(
        "search_id", "row_pos", "direction", *PAGE_COLUMNS[2:])


TOGGLE_SORT_SQL = with_ctes(OFFER_SEGMENTS) + f""",
keyed AS (SELECT *, {_text_key_sql('price')} AS k FROM summary),
stepped AS (
  SELECT *, coalesce(lag(k) OVER (PARTITION BY search_id ORDER BY offer_pos) > k, false) AS down
  FROM keyed
),
directed AS (
  SELECT *, CASE WHEN bool_or(down) OVER (PARTITION BY search_id) THEN 'asc' ELSE 'desc' END
            AS direction
  FROM stepped
)
SELECT search_id,
       CAST(row_number() OVER (PARTITION BY search_id
            ORDER BY CASE WHEN direction = 'asc' THEN k END ASC,
                     CASE WHEN direction = 'desc' THEN k END DESC, offer_pos) - 1 AS INTEGER)
         AS row_pos,
       direction, offer_id, offer_pos, departure, arrival, carrier, stops, price
FROM directed
"""


def stable_resort(spark: SparkSession, tables_dir: str,
                  clicks=(("price", True), ("stops", True))) -> DataFrame:
    """Several header sorts applied in turn, each keeping earlier order on ties."""
    return ordering.stable_resort(_summaries(spark, tables_dir), clicks).select(*PAGE_COLUMNS)


STABLE_RESORT_SQL = with_ctes(OFFER_SEGMENTS) + f"""
SELECT search_id,
       CAST(row_number() OVER (PARTITION BY search_id
            ORDER BY {_text_key_sql('stops')} ASC,
                     {_text_key_sql('price')} ASC, offer_pos) - 1 AS INTEGER) AS row_pos,
       offer_id, offer_pos, departure, arrival, carrier, stops, price
FROM summary
"""


def first_page(spark: SparkSession, tables_dir: str, column: str | None = "price",
               ascending: bool = True) -> DataFrame:
    """The first ten rows of every search under a column sort."""
    return ordering.first_page(_summaries(spark, tables_dir), column, ascending
                               ).select(*PAGE_COLUMNS)


FIRST_PAGE_SQL = f"SELECT * FROM ({sort_results_sql('price', True)}) WHERE row_pos < 10"


def page_slice(spark: SparkSession, tables_dir: str, page: int = 2, size: int = 10,
               column: str | None = None, ascending: bool = True) -> DataFrame:
    """One page of every search's summaries, in response order by default."""
    return ordering.page_slice(_summaries(spark, tables_dir), page, size, column, ascending
                               ).select(*PAGE_COLUMNS)


PAGE_SLICE_SQL = with_ctes(OFFER_SEGMENTS) + """,
numbered AS (
  SELECT search_id,
         CAST(row_number() OVER (PARTITION BY search_id ORDER BY offer_pos) - 1 AS INTEGER) AS row_pos,
         offer_id, offer_pos, departure, arrival, carrier, stops, price
  FROM summary
)
SELECT * FROM numbered WHERE row_pos >= 10 AND row_pos < 20
"""


def page_count(spark: SparkSession, tables_dir: str, size: int = 10) -> DataFrame:
    """Pages per search and rows on the last page."""
    return ordering.page_count(summary.summary_columns(stored_offers(spark, tables_dir)), size)


PAGE_COUNT_SQL = with_ctes(OFFER_SEGMENTS) + """
SELECT search_id, count(*) AS rows, CAST(ceil(count(*) / 10) AS BIGINT) AS pages,
       count(*) - 10 * (CAST(ceil(count(*) / 10) AS BIGINT) - 1) AS last_page_rows
FROM summary GROUP BY search_id
"""


def display_columns(spark: SparkSession, tables_dir: str, hidden=()) -> DataFrame:
    """Summaries as the five labelled text columns of the result table, less the hidden ones."""
    shown = presentation.display_columns(
        summary.summarize_offers(stored_offers(spark, tables_dir)))
    return presentation.visible_columns(shown, hidden)


DISPLAY_COLUMNS_SQL = with_ctes(OFFER_SEGMENTS) + """
SELECT search_id, offer_pos,
       coalesce(departure, 'null') AS departure_date, coalesce(arrival, 'null') AS arrival_date,
       coalesce(carrier, 'null') AS airline_code, coalesce(CAST(stops AS VARCHAR), 'null') AS stops,
       coalesce(price, 'null') AS price_eur
FROM summary
"""


def encode_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON payload of records per search, in response order, nulls kept."""
    return presentation.encode_results(_summaries(spark, tables_dir))


# Payloads compare as parsed JSON: key order and spacing carry no meaning.
ENCODE_RESULTS_SQL = with_ctes(OFFER_SEGMENTS) + """
SELECT search_id, count(*) AS records,
       CAST(to_json(list({'departure': departure, 'arrival': arrival, 'IATA Code': carrier,
                          'Stops': stops, 'Price': price} ORDER BY offer_pos)) AS VARCHAR) AS payload
FROM summary GROUP BY search_id
"""


def decode_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows decoded from the per-search payloads that encode_results builds."""
    return presentation.decode_results(
        presentation.encode_results(_summaries(spark, tables_dir)))


DECODE_RESULTS_SQL = with_ctes(OFFER_SEGMENTS) + """
SELECT search_id,
       CAST(row_number() OVER (PARTITION BY search_id ORDER BY offer_pos) - 1 AS INTEGER) AS row_pos,
       departure, arrival, carrier AS iata_code, stops, price
FROM summary
"""


def page_payloads(spark: SparkSession, tables_dir: str, size: int = 10) -> DataFrame:
    """Every page of every search as a labelled JSON payload."""
    return presentation.page_payloads(_summaries(spark, tables_dir), size)


PAGE_PAYLOADS_SQL = with_ctes(OFFER_SEGMENTS) + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY offer_pos) - 1 AS row_pos,
         count(*) OVER (PARTITION BY search_id) AS n
  FROM summary
)
SELECT search_id, CAST(row_pos // 10 + 1 AS INTEGER) AS page, CAST(ceil(max(n) / 10) AS INTEGER) AS pages,
       CAST(to_json(list({'Departure Date': coalesce(departure, 'null'),
                          'Arrival Date': coalesce(arrival, 'null'),
                          'Airline Code': coalesce(carrier, 'null'),
                          'Stops': CAST(stops AS VARCHAR),
                          'Price (EUR)': coalesce(price, 'null')} ORDER BY row_pos)) AS VARCHAR) AS payload
FROM numbered GROUP BY search_id, row_pos // 10
"""
