"""Column layouts used by the readers and writers.

Only the fields the jobs use are declared; Parquet and JSON readers given these
schemas skip every other field, which keeps scans narrow.
"""

from pyspark.sql import types as T

SEGMENT = T.StructType([
    T.StructField("departure", T.StructType([T.StructField("at", T.StringType())])),
    T.StructField("arrival", T.StructType([T.StructField("at", T.StringType())])),
    T.StructField("operating", T.StructType([T.StructField("carrierCode", T.StringType())])),
])

ITINERARY = T.StructType([T.StructField("segments", T.ArrayType(SEGMENT))])

PRICE = T.StructType([
    T.StructField("grandTotal", T.StringType()),
    T.StructField("currency", T.StringType()),
])

# The part of one provider offer that the summary needs.
OFFER = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("price", PRICE),
    T.StructField("itineraries", T.ArrayType(ITINERARY)),
])

# Search-level columns stored next to every offer.
SEARCH_FIELDS = [
    T.StructField("search_id", T.StringType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("departure_date", T.DateType()),
    T.StructField("adults", T.IntegerType()),
    T.StructField("offer_pos", T.IntegerType()),
]

# Narrow read schema of the stored offer table.
STORED_OFFER = T.StructType(SEARCH_FIELDS + list(OFFER.fields))

SEARCH_REQUEST = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("departure_date", T.StringType()),
    T.StructField("adults", T.IntegerType()),
])

VIEW_ACTION = T.StructType([
    T.StructField("action_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("action_at", T.TimestampNTZType()),
    T.StructField("action", T.StringType()),
    T.StructField("column_index", T.IntegerType()),
    T.StructField("search_id", T.StringType()),
])

RESPONSE_FILE = T.StructType([
    T.StructField("search_id", T.StringType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
])

# One exported result record, with the field names the result table reads.
RECORD = T.StructType([
    T.StructField("departure", T.StringType()),
    T.StructField("arrival", T.StringType()),
    T.StructField("IATA Code", T.StringType()),
    T.StructField("Stops", T.LongType()),
    T.StructField("Price", T.StringType()),
])

SUMMARY_COLUMNS = ["search_id", "offer_id", "offer_pos", "departure", "arrival",
                   "carrier", "stops", "price"]
