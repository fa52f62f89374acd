"""Browser sessions: the accumulated result table and what users did with it.

Clicks can repeat exactly (same action_id) and arrive late, so every report
works on distinct rows ordered by (action_at, action_id), never by arrival.
"""

import math

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F, types as T

from offerlens.operators.ordering import DEFAULT_PAGE_SIZE, RESULT_COLUMNS
from offerlens.operators.presentation import DISPLAY_LABELS, visible_cells
from offerlens.storage import partition_count

COLUMN_COUNT = len(RESULT_COLUMNS)


def search_clicks(actions: DataFrame) -> DataFrame:
    """Distinct search clicks per session, numbered from 0 as batch_pos in click order."""
    clicks = (actions.where((F.col("action") == "search") & F.col("search_id").isNotNull())
              .select("session_id", "action_id", "action_at", "search_id").distinct())
    w = Window.partitionBy("session_id").orderBy("action_at", "action_id")
    return clicks.withColumn("batch_pos", (F.row_number().over(w) - 1).cast("int"))


def search_positions(summaries: DataFrame) -> DataFrame:
    """Summaries with their 0-based index in response order (``_index``) and the
    search's row count (``_rows``); both windows share one exchange on search_id."""
    return (summaries
            .withColumn("_index", F.row_number().over(
                Window.partitionBy("search_id").orderBy("offer_pos")) - 1)
            .withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("search_id"))))


def _clicks_with_offsets(actions: DataFrame, positioned: DataFrame) -> DataFrame:
    """Search clicks with the number of table rows appended before each of them.

    Only click rows (small) are ordered per session; the summaries are never
    gathered per session.
    """
    sizes = positioned.where(F.col("_index") == 0).select("search_id", "_rows")
    before = (Window.partitionBy("session_id").orderBy("batch_pos")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (search_clicks(actions).join(sizes, "search_id", "left")
            .withColumn("_rows", F.coalesce("_rows", F.lit(0)).cast("bigint"))
            .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0))))


# Clicks on one search that one task joins with its rows.
CLICKS_PER_PART = 1000


def append_results(actions: DataFrame, summaries: DataFrame,
                   clicks_per_part: int = CLICKS_PER_PART) -> DataFrame:
    """Each session's result table: the summaries of every search it ran, appended
    in click order, duplicates kept; row_pos runs by batch_pos, then offer_pos.

    A row's position is its search's offset (rows appended by earlier clicks)
    plus its index in the search, so the big side is only joined by search_id.
    The clicks on a popular search are spread over as many parts as they fill, and
    only that search's rows are copied to each of them.
    """
    positioned = search_positions(summaries)
    clicks = _clicks_with_offsets(actions, positioned).select(
        "session_id", "search_id", "batch_pos", "_offset")
    parts = (actions.where((F.col("action") == "search") & F.col("search_id").isNotNull())
             .groupBy("search_id").agg(F.ceil(F.count(F.lit(1)) / clicks_per_part).alias("_parts"))
             .where(F.col("_parts") > 1))
    some = F.coalesce("_parts", F.lit(1))
    spread = clicks.join(parts, "search_id", "left").withColumn(
        "_part", F.pmod(F.xxhash64("session_id", "batch_pos"), some)).drop("_parts")
    copied = positioned.join(parts, "search_id", "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0).cast("long"), some - 1))).drop("_parts")
    return (spread.join(copied, ["search_id", "_part"])
            .select("session_id", (F.col("_offset") + F.col("_index")).cast("int").alias("row_pos"),
                    "batch_pos", "search_id", "offer_id", "offer_pos", "departure", "arrival",
                    "carrier", "stops", "price"))


def session_page_counts(actions: DataFrame, summaries: DataFrame,
                        size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Per session with a search: searches run, rows in its table, pages of ``size``.

    A search click that names no search counts as a search without rows.
    """
    clicks = actions.where(F.col("action") == "search").distinct()
    sizes = summaries.groupBy("search_id").agg(F.count(F.lit(1)).alias("_rows"))
    return (clicks.join(sizes, "search_id", "left").groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("searches"),
                 F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"))
            .withColumn("pages", F.ceil(F.col("rows") / F.lit(size)).cast("bigint")))


def column_visibility(actions: DataFrame) -> DataFrame:
    """Per session and result column: valid show/hide flips and final visibility.

    Copies are removed first; then one grouped aggregate of five conditional
    counts per session (combined map-side), spread into five rows.
    """
    toggles = (F.col("action") == "toggle")
    counts = [F.count_if(toggles & (F.col("column_index") == i)).alias(f"t{i}")
              for i in range(COLUMN_COUNT)]
    spread = F.array(*[F.struct(F.lit(i).alias("column_index"), F.col(f"t{i}").alias("toggles"))
                       for i in range(COLUMN_COUNT)])
    return (actions.distinct().groupBy("session_id").agg(*counts)
            .select("session_id", F.inline(spread))
            .select("session_id", "column_index", (F.col("toggles") % 2 == 0).alias("visible"),
                    "toggles"))


def session_funnel_daily(actions: DataFrame) -> DataFrame:
    """Per day of a session's first click: sessions, and those that searched,
    sorted, paged and toggled. Existence flags and minima ignore copies, so no
    copy removal is needed."""
    def did(*names):
        return F.max(F.col("action").isin(*names)).alias("_" + names[0])
    per_session = (actions.groupBy("session_id")
                   .agg(F.min("action_at").alias("_first"), did("search"), did("sort"),
                        did("next", "prev"), did("toggle")))
    return (per_session.groupBy(F.to_date("_first").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if("_search").alias("searched"),
                 F.count_if("_sort").alias("sorted"),
                 F.count_if("_next").alias("paged"),
                 F.count_if("_toggle").alias("toggled")))


def sort_click_stats(actions: DataFrame) -> DataFrame:
    """Sort clicks and distinct sessions per column index, bad values included."""
    return (actions.where(F.col("action") == "sort").distinct()
            .groupBy("column_index")
            .agg(F.count(F.lit(1)).alias("sorts"),
                 F.count_distinct("session_id").alias("sessions")))


REPLAY_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("pages", T.IntegerType()),
    T.StructField("row_pos", T.IntegerType()),
    T.StructField("batch_pos", T.IntegerType()),
    T.StructField("search_id", T.StringType()),
    T.StructField("offer_pos", T.IntegerType()),
    *[T.StructField(name, T.StringType()) for name in DISPLAY_LABELS],
    T.StructField("visible_columns", T.ArrayType(T.StringType())),
])

def _replayer(size: int):
    """Build the per-session replay function.

    Everything it uses is defined inside, so Spark ships it to the Python
    workers by value and they need nothing but pandas.
    """
    sources = list(RESULT_COLUMNS)
    labels_all = list(DISPLAY_LABELS.values())
    names = REPLAY_SCHEMA.fieldNames()
    width = len(sources)

    def cell(v):
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return "null"
        if isinstance(v, float) and v.is_integer():
            return str(int(v))
        return str(v)

    def replay(key, rows: pd.DataFrame, clicks: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row_pos").reset_index(drop=True)
        by_batch = {int(b): list(g.index) for b, g in rows.groupby("batch_pos", sort=False)}
        keys = {c: [cell(v).lower() for v in rows[c]] for c in sources}
        order, page, visible = [], 1, [True] * width
        for click in clicks.sort_values(["action_at", "action_id"]).itertuples(index=False):
            pages = max(1, math.ceil(len(order) / size))
            column = None if pd.isna(click.column_index) else int(click.column_index)
            if click.action == "search":
                order = order + by_batch.get(int(click.batch_pos), [])
                page = 1
            elif click.action == "sort" and column is not None and 0 <= column < width:
                k = keys[sources[column]]
                already_up = all(k[a] <= k[b] for a, b in zip(order, order[1:]))
                # Python's sort is stable in both directions, as a header sort must be.
                order = sorted(order, key=lambda i: k[i], reverse=already_up)
            elif click.action == "next" and page < pages:
                page += 1
            elif click.action == "prev" and page > 1:
                page -= 1
            elif click.action == "toggle" and column is not None and 0 <= column < width:
                visible[column] = not visible[column]
        pages = max(1, math.ceil(len(order) / size))
        shown_labels = [lab for lab, v in zip(labels_all, visible) if v]
        out = []
        start = (page - 1) * size
        for pos, i in enumerate(order[start:start + size], start=start):
            r = rows.loc[i]
            out.append([int(key[0]), page, pages, pos, int(r["batch_pos"]), r["search_id"],
                        int(r["offer_pos"]), *[cell(r[c]) for c in sources], shown_labels])
        if not out:
            out.append([int(key[0]), page, pages, *[None] * (4 + width), shown_labels])
        return pd.DataFrame(out, columns=names)

    return replay


def replay_table_view(actions: DataFrame, summaries: DataFrame,
                      size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Replay each session's clicks and return the page its table finally shows.

    A search appends its summaries and goes back to page 1; a header click sorts
    the whole table stably by the column's text, ascending unless already
    ascending; next and prev move within the pages; a toggle hides or shows a
    column. Each click's effect depends on the table state the earlier clicks
    left, so the replay is sequential per session: Spark builds each session's
    table rows and distinct clicks, co-groups them by session and replays them
    in pandas. Output: the final page's rows in display order with their cells
    as text (null for hidden columns) and the visible column labels. A session
    without result rows has one row, which gives its visible columns only.
    """
    table = append_results(actions, summaries)
    clicks = (actions.where(F.col("action").isin("sort", "next", "prev", "toggle"))
              .select("session_id", "action_id", "action_at", "action", "column_index")
              .distinct()
              .withColumn("batch_pos", F.lit(None).cast("int"))
              .unionByName(search_clicks(actions).select(
                  "session_id", "action_id", "action_at", F.lit("search").alias("action"),
                  F.lit(None).cast("int").alias("column_index"), "batch_pos")))
    # Both inputs derive from the same click table; fresh names keep the
    # co-group keys unambiguous. A fixed partition count on both sides keeps
    # adaptive execution from folding the replay into a few Python tasks.
    parts = partition_count(actions.sparkSession)
    clicks = clicks.select(*[F.col(c).alias(c) for c in clicks.columns]).repartition(
        parts, "session_id")
    table = table.select(*[F.col(c).alias(c) for c in table.columns]).repartition(
        parts, "session_id")

    view = (table.groupBy("session_id")
            .cogroup(clicks.groupBy("session_id"))
            .applyInPandas(_replayer(size), REPLAY_SCHEMA))
    return visible_cells(view, "visible_columns")
