"""As-of lookups: the latest value that was known at a given moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Width of the time slots, in the unit of the moments (minutes: 30 days).
SLOT = 30 * 1440


def last_known(moments: DataFrame, events: DataFrame, owner: str, series: str, at: str, value: str,
               slot: int = SLOT) -> DataFrame:
    """``(owner, at, series, known_at, value)`` for every moment and every series of its owner that has begun.

    ``moments(owner, at)`` and ``events(owner, series, at, value)`` carry times
    as whole numbers. An event at the moment itself is known; of events at one
    time the largest value counts. ``series`` may be NULL, which is a series
    like any other; rows with another NULL are ignored. Repeated rows change
    nothing.

    Time is cut into slots. What was known when a slot began is carried over
    from one row per slot, and only events and moments of the same slot are
    sorted together, so the history of one owner is spread over many tasks.
    """
    in_slot = F.floor(F.col(at) / slot).cast("long").alias("__slot")
    moments = moments.select(owner, at, in_slot).where(F.col(at).isNotNull()).distinct()
    events = events.where(F.col(at).isNotNull() & F.col(value).isNotNull()).groupBy(owner, series, at).agg(
        F.max(value).alias(value)).select(owner, series, at, in_slot, F.struct(at, value).alias("__event"))

    last_in_slot = events.groupBy(owner, series, "__slot").agg(F.max("__event").alias("__last"), F.lit(False).alias("__asked"))
    begun = last_in_slot.groupBy(owner, series).agg(F.min("__slot").alias("__first"))
    asked = moments.select(owner, "__slot").distinct().join(begun, owner).where("__slot >= __first").select(
        owner, series, "__slot", F.lit(None).cast(last_in_slot.schema["__last"].dataType).alias("__last"), F.lit(True).alias("__asked"))
    slots = last_in_slot.unionByName(asked).groupBy(owner, series, "__slot").agg(
        F.max("__last").alias("__last"), F.max("__asked").alias("__asked"))
    before = Window.partitionBy(owner, series).orderBy("__slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.withColumn("__carried", F.last("__last", ignorenulls=True).over(before)).where("__asked").drop("__last")

    none = F.lit(None).cast(events.schema["__event"].dataType)
    timeline = moments.join(carried, [owner, "__slot"]).select(owner, series, at, "__slot", "__carried", none.alias("__event"), "__asked").unionByName(
        events.select(owner, series, at, "__slot", none.alias("__carried"), "__event", F.lit(False).alias("__asked")))
    until = Window.partitionBy(owner, series, "__slot").orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = timeline.withColumn("__known", F.coalesce(F.last("__event", ignorenulls=True).over(until), "__carried"))
    return known.where("__asked AND __known IS NOT NULL").select(
        owner, at, series, F.col(f"__known.{at}").alias("known_at"), F.col(f"__known.{value}").alias(value))
