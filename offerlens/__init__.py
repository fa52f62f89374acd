"""offerlens: flight-offer search analytics as composable Spark DataFrame jobs.

Stored flight offers are nested (offer -> itineraries -> segments). The library
reduces every offer to a one-line summary (departure, arrival, first carrier,
stops, price label), orders and pages those summaries per search the way the
result table shows them, exports them as JSON records, validates the raw search
log and reports on routes, prices, sessions and response files. Every function
takes and returns DataFrames built from Spark built-ins, so the same code serves
one search or a table of millions of them.
"""

__version__ = "0.1.0"
