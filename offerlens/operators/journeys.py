"""Requests followed from the form to the screen."""

from pyspark.sql import DataFrame, Window, functions as F

from offerlens.operators.summary import summary_columns


def search_blocks(actions: DataFrame) -> DataFrame:
    """Each search click of a session and the number of other clicks before its next one.

    A running count of searches gives every click the search it follows; only click
    rows are ordered, one session at a time.
    """
    is_search = F.col("action") == "search"
    clicks = actions.select("session_id", "action_id", "action_at", "action", "search_id").distinct()
    so_far = Window.partitionBy("session_id").orderBy("action_at", "action_id")
    return (clicks.withColumn("block", F.count_if(is_search).over(so_far))
            .where(F.col("block") > 0)
            .groupBy("session_id", "block")
            .agg(F.max(F.when(is_search, F.struct("action_at", "action_id", "search_id"))).alias("shown"),
                 F.count_if(~is_search).alias("follow_ups")))


def search_journeys(valid: DataFrame, offers: DataFrame, files: DataFrame, actions: DataFrame) -> DataFrame:
    """When each valid request was answered and shown, with how many offers, and the clicks after.

    A request's searches are those stored or received for it. It is shown by the
    first search click of its session that names one of them. responded_at is null
    without a response; a request that was never shown has no search, offers or clicks.
    """
    answers = (offers.select("request_id", "search_id", F.col("fetched_at").alias("at"))
               .unionByName(files.select("request_id", "search_id", F.col("received_at").alias("at")))
               .where(F.col("request_id").isNotNull())
               .groupBy("request_id", "search_id").agg(F.min("at").alias("at")))
    responded = answers.groupBy("request_id").agg(F.min("at").alias("responded_at"))
    blocks = search_blocks(actions).select("session_id", "shown", "follow_ups", F.col("shown.search_id").alias("search_id"))
    shown = (valid.select("request_id", "session_id").join(answers.select("request_id", "search_id"), "request_id")
             .join(blocks, ["session_id", "search_id"])
             .groupBy("request_id").agg(F.min(F.struct("shown", "follow_ups")).alias("first"))
             .select("request_id", F.col("first.shown.action_at").alias("shown_at"),
                     F.col("first.shown.search_id").alias("search_id"), F.col("first.follow_ups").alias("follow_ups")))
    sizes = summary_columns(offers).groupBy("search_id").agg(F.count(F.lit(1)).alias("found"))
    return (valid.select("request_id", "session_id", "requested_at")
            .join(responded, "request_id", "left")
            .join(shown.join(sizes, "search_id", "left"), "request_id", "left")
            .select("request_id", "session_id", "requested_at", "responded_at", "shown_at", "search_id",
                    F.when(F.col("search_id").isNotNull(), F.coalesce("found", F.lit(0))).alias("offers"), "follow_ups"))
