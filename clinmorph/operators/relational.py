"""Table-in, table-out relational operators used by the research-table jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_columns(df: DataFrame, schema: T.StructType, constants: Mapping[str, object] | None = None) -> DataFrame:
    """Projects ``df`` onto a target schema by name.

    Columns of ``constants`` become literals; target columns absent from both
    ``df`` and ``constants`` become typed NULLs; every column is cast to its
    declared type, in the declared order.
    """
    constants = dict(constants or {})
    present = set(df.columns)
    out = []
    for field in schema.fields:
        if field.name in constants:
            value = F.lit(constants[field.name])
        elif field.name in present:
            value = F.col(field.name)
        else:
            value = F.lit(None)
        out.append(value.cast(field.dataType).alias(field.name))
    return df.select(*out)


def lookup_null_safe(df: DataFrame, mapping: DataFrame, df_key: Column, map_key: str, value: str,
                     out: str) -> DataFrame:
    """Scalar lookup where a NULL key matches the NULL-key mapping row.

    A miss gives NULL; a key with several mapping rows fails the job, as a
    scalar subquery returning more than one row would.
    """
    per_key = mapping.groupBy(F.col(map_key).alias("__map_key")).agg(
        F.count(F.lit(1)).alias("__n_map"), F.first(value, ignorenulls=False).alias("__map_value")
    )
    joined = df.withColumn("__lookup_key", df_key).join(
        per_key, F.col("__lookup_key").eqNullSafe(per_key["__map_key"]), "left"
    )
    checked = F.when(
        F.col("__n_map") > 1, F.raise_error(F.concat(F.lit(f"{out}: code maps to several rows: "),
                                                     F.coalesce(F.col("__lookup_key"), F.lit("NULL"))))
    ).otherwise(F.col("__map_value"))
    return joined.withColumn(out, checked).drop("__lookup_key", "__map_key", "__n_map", "__map_value")


def require_match(df: DataFrame, other: DataFrame, on) -> DataFrame:
    """Keeps rows of ``df`` with a partner in ``other``; repeats in ``other`` do not multiply."""
    return df.join(other, on, "left_semi")


def conflicting_keys(df: DataFrame, key: str, owner: str, count_col: str = "n_owners") -> DataFrame:
    """Non-NULL keys with more than one distinct owner, NULL counting as an owner."""
    pairs = df.where(F.col(key).isNotNull()).select(key, owner).distinct()
    return pairs.groupBy(key).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def exclude_keys(df: DataFrame, bad: DataFrame, key: str) -> DataFrame:
    """Drops rows whose key is NULL or listed in ``bad``."""
    return df.where(F.col(key).isNotNull()).join(bad.select(key), key, "left_anti")


def activity_spans(df: DataFrame, key: str, start: str, end: str, min_days: int,
                   start_out: str = "span_start", end_out: str = "span_end") -> DataFrame:
    """First start and last end per key, kept when strictly more than ``min_days`` apart."""
    spans = df.groupBy(key).agg(F.min(start).alias(start_out), F.max(end).alias(end_out))
    return spans.where(F.datediff(F.col(end_out), F.col(start_out)) > min_days)


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """All rows of several feeds of one table, duplicates kept."""
    out = feeds[0]
    for feed in feeds[1:]:
        out = out.unionByName(feed)
    return out
