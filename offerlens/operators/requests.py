"""The search-form log: normalisation, validation and request reports.

Logged rows can repeat exactly (same request_id); requests are reduced to one
row per request_id with ``distinct()`` before anything is counted.
"""

from pyspark.sql import DataFrame, Window, functions as F

from offerlens.functions import form_code, form_date
from offerlens.operators.percentiles import nearest_rank

# Travellers a request may ask for.
MIN_ADULTS, MAX_ADULTS = 1, 9

# Lead-time buckets in days: label, first day, last day (None = open end).
LEAD_BUCKETS = [("0-6", 0, 6), ("7-13", 7, 13), ("14-29", 14, 29), ("30-59", 30, 59),
                ("60-119", 60, 119), ("120+", 120, None)]


def seconds_between(start, end):
    """Seconds from ``start`` to ``end`` (zone-less timestamps), fractions kept.

    ``timestamp_diff`` works on the wall-clock values, so no session time zone
    or daylight-saving change enters the result.
    """
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def _is_code(c):
    return F.coalesce(c.rlike("\\A[A-Z]{3}\\z"), F.lit(False))


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id with normalised values, ``valid`` and ``reason``.

    Codes lose surrounding blanks and have a-z upper-cased; the date must be
    exactly YYYY-MM-DD and a real day; a null traveller count means 1. reason
    names the first failing check (origin, destination, departure_date, adults)
    and is null for a valid request. Copies of a logged row are removed first.
    """
    return check_requests(requests.distinct())


def check_requests(requests: DataFrame) -> DataFrame:
    """Normalise and check every row as it is (per-row only, so it also runs on
    a stream); see :func:`validate_requests`."""
    norm = requests.select(
        "request_id", "session_id", "requested_at",
        form_code(F.col("origin")).alias("origin"),
        form_code(F.col("destination")).alias("destination"),
        form_date(F.col("departure_date")).alias("departure_date"),
        F.coalesce(F.col("adults"), F.lit(1)).alias("adults"),
    )
    reason = (
        F.when(~_is_code(F.col("origin")), "origin")
        .when(~_is_code(F.col("destination")), "destination")
        .when(F.col("departure_date").isNull()
              | (F.col("departure_date") < F.to_date("requested_at")), "departure_date")
        .when(~F.col("adults").between(MIN_ADULTS, MAX_ADULTS), "adults")
    )
    return (norm.withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull())
            .select("request_id", "session_id", "requested_at", "origin", "destination",
                    "departure_date", "adults", "valid", "reason"))


def valid_requests(requests: DataFrame) -> DataFrame:
    """Normalised valid requests, one row per request_id."""
    return validate_requests(requests).where("valid").drop("valid", "reason")


def quarantine_requests(requests: DataFrame, folder: str) -> DataFrame:
    """Write the checked requests, the invalid ones apart, and return them all.

    ``folder`` gets ``valid=true`` and ``valid=false``; the second is the quarantine, where each
    request has its reason.
    """
    checked = validate_requests(requests)
    checked.write.mode("overwrite").partitionBy("valid").parquet(folder)
    return requests.sparkSession.read.schema(checked.schema).parquet(folder).select(*checked.columns)


def answered_request_ids(*sources: DataFrame) -> DataFrame:
    """Distinct non-null request_ids found in any of the sources."""
    ids = None
    for src in sources:
        part = src.select("request_id").where(F.col("request_id").isNotNull())
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct()


def requests_without_offers(valid: DataFrame, stored: DataFrame, pending: DataFrame) -> DataFrame:
    """Valid requests that no stored search and no pending response file answers."""
    return (valid.join(answered_request_ids(stored, pending), "request_id", "left_anti")
            .select("request_id", "requested_at", "origin", "destination",
                    "departure_date", "adults"))


def fetch_coverage_daily(valid: DataFrame, stored: DataFrame, pending: DataFrame) -> DataFrame:
    """Per request day: requests stored, pending as raw files, or unanswered."""
    stored_ids = answered_request_ids(stored).withColumn("_stored", F.lit(True))
    pending_ids = answered_request_ids(pending).withColumn("_pending", F.lit(True))
    marked = (valid.select("request_id", F.to_date("requested_at").alias("day"))
              .join(stored_ids, "request_id", "left")
              .join(pending_ids, "request_id", "left"))
    is_stored = F.coalesce(F.col("_stored"), F.lit(False))
    is_pending = ~is_stored & F.coalesce(F.col("_pending"), F.lit(False))
    return (marked.groupBy("day")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(is_stored).alias("stored"),
                 F.count_if(is_pending).alias("pending"),
                 F.count_if(~is_stored & ~is_pending).alias("unanswered")))


def search_volume_daily(valid: DataFrame) -> DataFrame:
    """Valid requests and distinct sessions per request day and route."""
    return (valid.groupBy(F.to_date("requested_at").alias("day"), "origin", "destination")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("session_id").alias("sessions")))


def top_routes(valid: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested routes; ties by origin then destination."""
    per_route = valid.groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("requests"))
    # Top-k without a global sort; the k rows are then numbered in one small array.
    top = per_route.orderBy(F.col("requests").desc(), "origin", "destination").limit(k)
    ordered = F.sort_array(F.collect_list(F.struct(
        (-F.col("requests")).alias("_neg"), "origin", "destination", "requests")))
    return (top.agg(ordered.alias("_top"))
            .select(F.posexplode("_top").alias("_pos", "_r"))
            .select((F.col("_pos") + 1).cast("int").alias("rank"),
                    F.col("_r.origin").alias("origin"), F.col("_r.destination").alias("destination"),
                    F.col("_r.requests").alias("requests")))


def lead_time_histogram(valid: DataFrame) -> DataFrame:
    """Valid requests per bucket of days between request day and departure date.

    One global aggregate of conditional counts (combined map-side), turned into
    one row per bucket, so empty buckets still appear with 0.
    """
    lead = F.datediff("departure_date", F.to_date("requested_at"))
    counts = []
    for name, low, high in LEAD_BUCKETS:
        test = lead >= low if high is None else lead.between(low, high)
        counts.append(F.count_if(test).alias(name))
    per_bucket = F.array(*[F.struct(F.lit(name).alias("bucket"), F.col(f"`{name}`").alias("requests"))
                           for name, _, _ in LEAD_BUCKETS])
    return valid.agg(*counts).select(F.inline(per_bucket))


def session_search_counts(checked: DataFrame) -> DataFrame:
    """Per session: requests, valid requests, valid routes, first and last request time."""
    route = F.when(F.col("valid"), F.struct("origin", "destination"))
    return (checked.groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if("valid").alias("valid_requests"),
                 F.count_distinct(route).alias("routes"),
                 F.min("requested_at").alias("first_at"),
                 F.max("requested_at").alias("last_at")))


def repeat_searches(valid: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """Requests repeating an equal request of the same session within the time limit.

    The window is partitioned by session and searched values, so the previous
    equal request is simply the preceding row.
    """
    w = (Window.partitionBy("session_id", "origin", "destination", "departure_date", "adults")
         .orderBy("requested_at", "request_id"))
    gap = seconds_between(F.lag("requested_at").over(w), F.col("requested_at"))
    return (valid.select("request_id", "session_id",
                         F.lag("request_id").over(w).alias("previous_request_id"),
                         gap.alias("gap_seconds"))
            .where(F.col("gap_seconds") <= F.lit(float(within_seconds))))


def response_delay_percentiles(valid: DataFrame, stored: DataFrame, pending: DataFrame) -> DataFrame:
    """Per request day: median, 90th percentile and largest delay to the first response.

    The first response per request is a map-side combined ``min``; percentiles
    are exact nearest-rank values.
    """
    first = (stored.select("request_id", F.col("fetched_at").alias("at"))
             .unionByName(pending.select("request_id", F.col("received_at").alias("at")))
             .where(F.col("request_id").isNotNull())
             .groupBy("request_id").agg(F.min("at").alias("first_at")))
    delays = (valid.join(first, "request_id", "inner")
              .select(F.to_date("requested_at").alias("day"),
                      seconds_between(F.col("requested_at"), F.col("first_at")).alias("delay")))
    stats = nearest_rank(delays, ["day"], "delay", [50, 90])
    return stats.select("day", F.col("n").alias("requests"),
                        F.col("p50").alias("p50_seconds"), F.col("p90").alias("p90_seconds"),
                        F.col("max").alias("max_seconds"))


def approx_distinct_sessions_per_route(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sessions per route (HyperLogLog++, mergeable map-side)."""
    return (valid.groupBy("origin", "destination")
            .agg(F.approx_count_distinct("session_id", rsd).cast("double")
                 .alias("sessions_estimate")))


def related_routes(valid: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` routes that share most of their sessions with each route.

    share is the sessions that searched both routes, divided by those that searched either.
    Sessions with the same set of routes are counted first, so that pairs are made once for
    each different set; a session's set holds each route once, however often it was searched.
    """
    sets = (valid.groupBy("session_id")
            .agg(F.array_sort(F.collect_set(F.concat("origin", "destination"))).alias("routes"))
            .groupBy("routes").agg(F.count("*").alias("n")))
    one = sets.select("routes", "n", F.explode("routes").alias("route"))
    sizes = one.groupBy("route").agg(F.sum("n").alias("size"))
    later = F.filter("routes", lambda other: other > F.col("route"))
    pairs = (one.select("route", "n", F.explode(later).alias("related"))
             .groupBy("route", "related").agg(F.sum("n").alias("sessions")))
    both = pairs.unionByName(pairs.select(F.col("related").alias("route"), F.col("route").alias("related"), "sessions"))
    either = F.col("size") + F.col("related_size") - F.col("sessions")
    shares = (both.join(sizes, "route")
              .join(sizes.select(F.col("route").alias("related"), F.col("size").alias("related_size")), "related")
              .withColumn("share", F.col("sessions") / either))
    order = Window.partitionBy("route").orderBy(F.desc("share"), F.desc("sessions"), "related")

    def ends(route: str, prefix: str) -> list:
        return [F.substring(route, 1, 3).alias(f"{prefix}origin"), F.substring(route, 4, 3).alias(f"{prefix}destination")]

    return (shares.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(*ends("route", ""), "rank", *ends("related", "related_"), "sessions", "share"))
