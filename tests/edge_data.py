"""Small hand-built inputs, made up for the tests; each offer pins one behaviour."""

import datetime as dt

from pyspark.sql import functions as F

from offerlens import schema
from offerlens.sources import responses

# One made-up provider response of ten offers.
EDGE_RESPONSE = """[
 {"id":"1","price":{"grandTotal":"99.00","currency":"EUR"},"itineraries":[{"segments":[
   {"departure":{"at":"2024-03-01T08:00:00"},"arrival":{"at":"2024-03-01T10:00:00"},"operating":{"carrierCode":"XB"}}]}]},
 {"id":"2","price":{"grandTotal":"1000.00","currency":"EUR"},"itineraries":[{"segments":[
   {"departure":{"at":"2024-03-01T06:00:00"},"arrival":{"at":"2024-03-01T08:00:00"},"operating":{"carrierCode":"xa"}},
   {"departure":{"at":"2024-03-01T09:30:00"},"arrival":{"at":"2024-03-01T11:15:00"},"operating":{"carrierCode":"CC"}}]}]},
 {"id":"3","price":{"grandTotal":"250.50","currency":"EUR"},"itineraries":[{"segments":[
   {"departure":{"at":"2024-03-01T07:00:00"},"arrival":{"at":"2024-03-01T09:00:00"},"operating":{"carrierCode":"DD"}}]},{"segments":[
   {"departure":{"at":"2024-03-08T18:00:00"},"arrival":{"at":"2024-03-08T20:00:00"},"operating":{"carrierCode":"CC"}}]}]},
 {"id":"4","price":{"grandTotal":"120.00","currency":"EUR"},"itineraries":[{"segments":[
   {"departure":{"at":"2024-03-01T12:00:00"},"arrival":{"at":"2024-03-01T13:00:00"}},
   {"departure":{"at":"2024-03-01T14:00:00"},"arrival":{"at":"2024-03-01T16:00:00"},"operating":{"carrierCode":"EE"}}]}]},
 {"id":"5","price":{"grandTotal":"800.00","currency":"USD"},"itineraries":[{"segments":[
   {"departure":{"at":"2024-03-01T01:00:00"},"arrival":{"at":"2024-02-29T13:00:00"},"operating":{"carrierCode":"FF"}},
   {"departure":{"at":"2024-02-29T15:00:00"},"arrival":{"at":"2024-02-29T22:00:00"},"operating":{"carrierCode":"GG"}}]}]},
 {"id":"6","price":{"grandTotal":"75.00"},"itineraries":[{"segments":null},{"segments":[
   {"departure":{"at":"2024-03-01T20:00:00"},"arrival":{"at":"2024-03-01T21:00:00"},"operating":{"carrierCode":"HH"}},null]}]},
 {"id":"7","price":{"grandTotal":"10.00","currency":"EUR"},"itineraries":[]},
 {"id":"8","price":{"grandTotal":"11.00","currency":"EUR"},"itineraries":[{"segments":[]}]},
 {"id":"9","price":{"grandTotal":"12.00","currency":"EUR"}},
 {"id":null,"price":{"grandTotal":"13.00","currency":"EUR"},"itineraries":[{"segments":[
   {"departure":{"at":"2024-03-01T05:00:00"},"arrival":{"at":"2024-03-01T06:00:00"},"operating":{"carrierCode":"JJ"}}]}]}
]"""

# Expected summary of EDGE_RESPONSE: offer_id, departure, arrival, carrier, stops, price.
EDGE_SUMMARY = [
    ("1", "2024-03-01T08:00:00", "2024-03-01T10:00:00", "XB", 0, "99.00EUR"),
    ("2", "2024-03-01T06:00:00", "2024-03-01T11:15:00", "xa", 1, "1000.00EUR"),
    ("3", "2024-03-01T07:00:00", "2024-03-08T20:00:00", "DD", 1, "250.50EUR"),
    ("4", "2024-03-01T12:00:00", "2024-03-01T16:00:00", None, 1, "120.00EUR"),
    ("5", "2024-02-29T15:00:00", "2024-02-29T22:00:00", "FF", 1, "800.00USD"),
    ("6", "2024-03-01T20:00:00", "2024-03-01T21:00:00", "HH", 1, None),
]

PATH = "landing/origin=AAA/destination=BBB/departure_date=2024-03-01/adults=1/{}.json"
FETCHED = dt.datetime(2024, 2, 20, 10, 0, 0)


def response_files(spark, bodies):
    """Response-file rows: (search_id, body) pairs, or (search_id, body, path)."""
    rows = []
    for item in bodies:
        search_id, body = item[0], item[1]
        path = item[2] if len(item) > 2 else PATH.format(search_id)
        rows.append((search_id, 7, FETCHED, path, body))
    return spark.createDataFrame(rows, schema.RESPONSE_FILE)


def stored_offers(spark, bodies):
    """Offers shaped like the stored table, parsed from made-up response bodies."""
    parsed = responses.parse_responses(response_files(spark, bodies))
    return parsed.withColumnRenamed("received_at", "fetched_at").select(
        *[F.col(f.name) for f in schema.STORED_OFFER.fields])
