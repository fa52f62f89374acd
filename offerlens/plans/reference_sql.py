"""Shared building blocks of the reference SQL statements (DuckDB dialect).

``OFFER_SEGMENTS`` defines, over the stored ``flight_offers`` table:
``offers`` (distinct stored rows), ``seg`` (one row per segment entry with
1-based itinerary and segment positions ip, sp) and ``summary`` (one row per
summarised offer with the search columns carried along).
"""

OFFER_SEGMENTS = """
offers AS (
  SELECT DISTINCT search_id, offer_pos, id, price, itineraries, origin, destination,
         departure_date, adults, request_id, fetched_at
  FROM flight_offers
),
itin AS (
  SELECT *, unnest(range(1, len(itineraries) + 1)) AS ip FROM offers
),
seg_pos AS (
  SELECT *, unnest(range(1, len(itineraries[ip].segments) + 1)) AS sp FROM itin
),
seg AS (
  SELECT search_id, offer_pos, id, price, origin, destination, departure_date, adults,
         request_id, fetched_at, ip, sp, itineraries[ip].segments[sp] AS s
  FROM seg_pos
),
summary AS (
  SELECT search_id, id AS offer_id, offer_pos,
         min(s.departure['at']) AS departure,
         max(s.arrival['at']) AS arrival,
         first(s.operating.carrierCode ORDER BY ip, sp) AS carrier,
         count(*) - 1 AS stops,
         price.grandTotal || price.currency AS price,
         price.currency AS currency,
         TRY_CAST(price.grandTotal AS DECIMAL(18,2)) AS amount,
         origin, destination, departure_date, adults, request_id, fetched_at
  FROM seg
  WHERE id IS NOT NULL
  GROUP BY search_id, offer_pos, id, price, origin, destination, departure_date, adults,
           request_id, fetched_at
)
"""

# Per stored search (after OFFER_SEGMENTS): its values and cheapest summarised euro amount.
SEARCH_FARES = """
fares AS (
  SELECT o.search_id, o.origin, o.destination, o.departure_date, o.adults, o.fetched_at, e.min_eur
  FROM (SELECT DISTINCT search_id, origin, destination, departure_date, adults, fetched_at FROM offers) o
  LEFT JOIN (SELECT search_id, min(amount) AS min_eur FROM summary
             WHERE currency = 'EUR' AND price IS NOT NULL GROUP BY search_id) e USING (search_id)
)
"""

# Normalised search requests, one row per request_id, with validity and reason.
VALID_REQUESTS = """
raw_requests AS (
  SELECT DISTINCT request_id, session_id, requested_at, origin AS o, destination AS d,
         departure_date AS dd, adults AS a
  FROM search_requests
),
norm AS (
  SELECT request_id, session_id, requested_at,
         translate(regexp_replace(o, '^[ \\t\\xa0]+|[ \\t\\xa0]+$', '', 'g'),
                   'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS origin,
         translate(regexp_replace(d, '^[ \\t\\xa0]+|[ \\t\\xa0]+$', '', 'g'),
                   'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS destination,
         CASE WHEN regexp_full_match(trim(dd, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(trim(dd, ' ') AS DATE) END AS departure_date,
         coalesce(a, 1) AS adults
  FROM raw_requests
),
checked AS (
  SELECT *,
         CASE WHEN origin IS NULL OR NOT regexp_full_match(origin, '[A-Z]{3}') THEN 'origin'
              WHEN destination IS NULL OR NOT regexp_full_match(destination, '[A-Z]{3}') THEN 'destination'
              WHEN departure_date IS NULL OR departure_date < CAST(requested_at AS DATE) THEN 'departure_date'
              WHEN adults < 1 OR adults > 9 THEN 'adults'
         END AS reason
  FROM norm
),
valid_requests AS (
  SELECT request_id, session_id, requested_at, origin, destination, departure_date, adults
  FROM checked WHERE reason IS NULL
)
"""


def with_ctes(*blocks: str) -> str:
    """Join CTE blocks into one WITH clause."""
    return "WITH " + ",\n".join(b.strip() for b in blocks) + "\n"


# Response files classified and parsed (DuckDB's json_transform for the offers).
OFFER_JSON_SHAPE = ('{"id":"VARCHAR","price":{"grandTotal":"VARCHAR","currency":"VARCHAR"},'
                    '"itineraries":[{"segments":[{"departure":{"at":"VARCHAR"},'
                    '"arrival":{"at":"VARCHAR"},"operating":{"carrierCode":"VARCHAR"}}]}]}')

RESPONSE_OFFERS = f"""
files AS (
  SELECT search_id, request_id, received_at, path, body,
         CASE WHEN length(body) = 0 THEN 'empty'
              WHEN NOT json_valid(body) THEN 'rejected' ELSE 'readable' END AS status
  FROM offer_responses WHERE suffix(path, '.json')
),
parsed AS (
  SELECT search_id, request_id, received_at, path,
         CASE WHEN json_type(body) = 'ARRAY' THEN json_transform(body, '[{OFFER_JSON_SHAPE}]')
              WHEN json_type(body) = 'OBJECT' THEN [json_transform(body, '{OFFER_JSON_SHAPE}')]
         END AS offers
  FROM files WHERE status = 'readable'
),
response_offers AS (
  SELECT search_id, request_id, received_at AS fetched_at,
         nullif(regexp_extract(path, '(?:^|/)origin=([^/]*)/', 1), '') AS origin,
         nullif(regexp_extract(path, '(?:^|/)destination=([^/]*)/', 1), '') AS destination,
         TRY_CAST(regexp_extract(path, '(?:^|/)departure_date=([^/]*)/', 1) AS DATE) AS departure_date,
         TRY_CAST(regexp_extract(path, '(?:^|/)adults=([^/]*)/', 1) AS INTEGER) AS adults,
         CAST(pos - 1 AS INTEGER) AS offer_pos,
         offers[pos].id AS id, offers[pos].price AS price, offers[pos].itineraries AS itineraries
  FROM (SELECT *, unnest(range(1, len(offers) + 1)) AS pos FROM parsed)
)
"""
