"""Exact order statistics per group without sorting whole groups.

A group may hold a large share of all rows (a busy day, a hot route), so no
group is ever ranked as a whole in one task. Instead:

1. One map-side combined aggregate per group gives the count ``n``, the
   largest value and a quantile sketch (``percentile_approx``, rank error at
   most ``n / accuracy``). For every wanted rank ``r`` the sketch yields a
   value band ``[lo, hi]`` that must contain the r-th smallest value.
2. A second combined aggregate counts, per group, the values below ``lo`` and
   inside the band, which confirms that the band holds rank ``r``.
3. Only the values inside the band (about ``4 n / accuracy`` per group) are
   ranked, in a window per group and wanted rank; the r-th smallest value is
   the one at position ``r - below`` there.

A group whose band does not confirm (never expected from the sketch's
guarantee) falls back to ranking all of its values, so results stay exact.
The narrow (group, value) rows are written once to the checkpoint folder and
every pass reads them from there.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from offerlens.storage import materialize

DEFAULT_ACCURACY = 10_000


def order_statistics(df: DataFrame, by, value: str, targets: dict,
                     accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per group: ``n``, ``max`` and, for each ``name -> (q, rank)`` in
    ``targets``, the ``rank(n)``-th smallest value (1-based) as column ``name``.

    ``q`` is the fraction near which the rank lies; ``rank`` maps the group
    size column to the exact wanted rank.
    """
    by = list(by)
    names = list(targets)
    eps = 2.0 / accuracy
    bounds = []
    for name in names:
        q = targets[name][0]
        bounds += [max(0.0, q - eps), min(1.0, q + eps)]
    # The passes below all read these narrow rows, written once.
    values = materialize(df.where(F.col(value).isNotNull()).select(*by, value))
    sketch = (values.groupBy(*by)
              .agg(F.count(F.lit(1)).alias("n"), F.max(value).alias("max"),
                   F.percentile_approx(value, bounds, accuracy).alias("_b")))
    for i, name in enumerate(names):
        sketch = (sketch.withColumn(f"_lo_{name}", F.col("_b")[2 * i])
                  .withColumn(f"_hi_{name}", F.col("_b")[2 * i + 1])
                  .withColumn(f"_r_{name}", targets[name][1](F.col("n")).cast("long")))
    sketch = sketch.drop("_b")

    def in_band(name: str) -> Column:
        return F.col(value).between(F.col(f"_lo_{name}"), F.col(f"_hi_{name}"))

    tallies = []
    for name in names:
        tallies += [F.count_if(F.col(value) < F.col(f"_lo_{name}")).alias(f"_below_{name}"),
                    F.count_if(in_band(name)).alias(f"_inside_{name}")]
    checked = values.join(sketch, by).groupBy(*by).agg(*tallies)
    groups = sketch.join(checked, by)
    for name in names:
        below, inside, rank = F.col(f"_below_{name}"), F.col(f"_inside_{name}"), F.col(f"_r_{name}")
        groups = groups.withColumn(f"_ok_{name}", (below < rank) & (rank <= below + inside))

    picks = []
    for name in names:
        ok = F.col(f"_ok_{name}")
        band = (values.join(groups.select(*by, f"_lo_{name}", f"_hi_{name}", f"_below_{name}",
                                          f"_r_{name}", f"_ok_{name}"), by)
                .where(~ok | in_band(name))
                .select(*by, value, F.lit(name).alias("_target"),
                        F.when(ok, F.col(f"_r_{name}") - F.col(f"_below_{name}"))
                        .otherwise(F.col(f"_r_{name}")).alias("_pos")))
        picks.append(band)
    banded = picks[0]
    for more in picks[1:]:
        banded = banded.unionByName(more)
    w = Window.partitionBy(*by, "_target").orderBy(value)
    chosen = (banded.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == F.col("_pos"))
              .groupBy(*by)
              .pivot("_target", names)
              .agg(F.first(value)))
    return groups.select(*by, "n", "max").join(chosen, by)


def nearest_rank(df: DataFrame, by, value: str, percents,
                 accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Nearest-rank percentiles: the smallest value with at least p% of the
    group's values at most it. ``percents`` are integers (50, 90, ...); adds
    ``n``, ``max`` and ``p<percent>``."""
    targets = {}
    for p in percents:
        p = int(p)
        targets[f"p{p}"] = (p / 100.0, lambda n, p=p: F.floor((n * p + 99) / 100))
    return order_statistics(df, by, value, targets, accuracy)


def exact_median(df: DataFrame, by, value: str, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Median per group: the middle value, or the mean of the two middle values."""
    targets = {"_low": (0.5, lambda n: F.floor((n + 1) / 2)),
               "_high": (0.5, lambda n: F.floor(n / 2) + 1)}
    stats = order_statistics(df, by, value, targets, accuracy)
    return (stats.withColumn("median", (F.col("_low") + F.col("_high")) / 2)
            .drop("_low", "_high"))


def median_from_counts(df: DataFrame, by, value: str) -> DataFrame:
    """Exact median per group for values with few distinct values (amounts in
    cents, for example).

    Values are counted per (group, value) with a map-side combined aggregate, so
    a group shrinks to its distinct values before the exchange; only those
    counts are ordered in a window per group. Gives n, min and median. Use :func:`exact_median` when
    values are mostly distinct.
    """
    counts = (df.where(F.col(value).isNotNull()).groupBy(*by, value)
              .agg(F.count(F.lit(1)).alias("_count")))
    upto = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (counts.withColumn("_cum", F.sum("_count").over(upto))
              .withColumn("_n", F.sum("_count").over(Window.partitionBy(*by))))
    low_rank = F.floor((F.col("_n") + 1) / 2)
    high_rank = F.floor(F.col("_n") / 2) + 1
    return (ranked.groupBy(*by)
            .agg(F.max("_n").alias("n"), F.min(value).alias("min"),
                 F.min(F.when(F.col("_cum") >= low_rank, F.col(value))).alias("_low"),
                 F.min(F.when(F.col("_cum") >= high_rank, F.col(value))).alias("_high"))
            .withColumn("median", (F.col("_low") + F.col("_high")) / 2)
            .drop("_low", "_high"))
