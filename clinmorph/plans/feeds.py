"""Finding the days on which a feed of the raw extract broke.

Only counts per day are compared, so the work after the first aggregation
depends on the length of the calendar and not on the rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The day to which a row of each table belongs.
FEED_DATES = {"visit": "contact_date", "charge_txn": "orig_service_date", "med_order": "ordering_date",
              "lab_order": "ordering_date", "lab_component": "update_date", "problem": "noted_date"}
#: Weeks on either side with which a day is compared.
WEEKS = 4
#: Smallest deviation that is reported, in standard deviations of the table's own noise.
LEAST_SCORE = 5.0
#: Smallest lasting change that is reported, as a share of the larger level.
LEAST_CHANGE = 0.2


def daily_rows(raw: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, day, rows)`` for every day from a table's first to its last, 0 where it has no row.

    Rows without a date belong to no day.
    """
    parts = [raw[table].select(F.lit(table).alias("table_name"), F.to_date(date).alias("day"))
             for table, date in FEED_DATES.items() if table in raw]
    counted = reduce(DataFrame.unionByName, parts).where("day IS NOT NULL").groupBy("table_name", "day").agg(
        F.count(F.lit(1)).alias("rows"))
    calendar = counted.groupBy("table_name").agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        "table_name", F.explode(F.sequence("first", "last")).alias("day"))
    return calendar.join(counted, ["table_name", "day"], "left").select(
        "table_name", "day", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def _deviation(found: Column, expected: Column) -> Column:
    """Difference of two counts in standard deviations; the root gives large and small counts the same noise."""
    return 2 * (F.sqrt(found + 0.375) - F.sqrt(expected + 0.375))


def _scored(days: DataFrame, score: Column) -> DataFrame:
    """Adds ``score``, divided by the table's usual deviation where that is above that of pure chance."""
    usual = F.percentile_approx(F.abs("score"), 0.5, 10_000).over(Window.partitionBy("table_name")) / 0.6745
    return days.withColumn("score", score).withColumn("score", F.col("score") / F.greatest(usual, F.lit(1.0)))


def feed_breaks(daily: DataFrame) -> DataFrame:
    """Days on which the rows of a table suddenly drop or jump.

    ``kind`` is ``day`` for a single day that differs from the same weekday in
    the four weeks before and after it, and ``level`` for the first day of a
    lasting change between two spans of four weeks. ``rows`` are those of the
    day, or a day's mean after the change; ``expected`` is the median of the
    weekdays, or the mean before the change. ``score`` is negative for drops.
    Slow growth and the rhythm of the week are no breaks. Tables of only a few rows a
    day show no drops, as chance alone empties such days.
    """
    number = daily.withColumn("weekday", F.dayofweek("day"))
    near = Window.partitionBy("table_name", "weekday").orderBy("day")
    others = F.concat(F.collect_list("rows").over(near.rowsBetween(-WEEKS, -1)), F.collect_list("rows").over(near.rowsBetween(1, WEEKS)))
    days = number.withColumn("others", F.array_sort(others)).where(F.size("others") >= WEEKS)
    middle = (F.expr("others[(size(others) - 1) div 2]") + F.expr("others[size(others) div 2]")) / 2
    days = _scored(days.withColumn("expected", middle), _deviation(F.col("rows"), F.col("expected")))
    single = days.where(F.abs("score") >= LEAST_SCORE).select(
        "table_name", "day", F.lit("day").alias("kind"), F.col("rows").cast("double").alias("rows"), "expected", "score")

    span, order = 7 * WEEKS, Window.partitionBy("table_name").orderBy("day")
    before, after = order.rowsBetween(-span, -1), order.rowsBetween(0, span - 1)
    levels = daily.select("table_name", "day", F.sum("rows").over(before).alias("old"), F.sum("rows").over(after).alias("new"),
                          (F.count(F.lit(1)).over(before) + F.count(F.lit(1)).over(after)).alias("days")).where(F.col("days") == 2 * span)
    # Both spans are counts with noise, so their difference has twice the variance.
    levels = _scored(levels, _deviation(F.col("new"), F.col("old")) / F.sqrt(F.lit(2.0)))
    around = order.rowsBetween(1 - span, span - 1)
    peak = F.max(F.struct(F.abs("score").alias("size"), "day")).over(around)
    lasting = levels.withColumn("peak", peak["day"]).where(
        (F.col("peak") == F.col("day")) & (F.abs("score") >= LEAST_SCORE)
        & (F.abs(F.col("new") - F.col("old")) >= LEAST_CHANGE * F.greatest("new", "old")))
    return single.unionByName(lasting.select("table_name", "day", F.lit("level").alias("kind"), (F.col("new") / span).alias("rows"),
                                             (F.col("old") / span).alias("expected"), "score"))
