"""Repeatable pseudonymous keys and dense row numbering.

All randomness is a keyed SHA-256 of the source value, so the same input and
secret give the same output on any partitioning, after any task retry.

Dense numbering (``row_ids``) never funnels rows through one partition: rows
are spread over hash buckets, each bucket is counted, a running sum over the
small bucket table gives each bucket its first ID, and rows are numbered inside
their bucket. The rows are stored once with their bucket and shuffled once, without
their digest, which is cheaper to compute again than to move. They are stored sorted by
their texts, because rows with equal texts side by side compress far better, also in the
shuffle. When a bucket is
crowded, identical rows are first collapsed into one row with a multiplicity
(partial aggregation before the shuffle), so a row repeated a billion times costs
one row in the sort; it is expanded back in chunks that are spread over tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinmorph.functions import rules
from clinmorph.functions.expressions import digest_number, keyed_digest, keyed_number
from clinmorph.sources.sinks import materialize_table, new_work_dir

# Hex digits of the digest that pick a bucket: 16**4 = 65,536 buckets, so the
# numbering window runs in up to 65,536 tasks. The bucket table is broadcast,
# so its size is bounded by this constant. Buckets are digest prefixes, so the
# IDs do not depend on this choice.
BUCKET_HEX_DIGITS = 4
# Largest run of IDs that one generated array may hold when identical rows
# are expanded back; larger runs are split into chunks spread over tasks.
# Identical rows are collapsed when a bucket has more rows than this.
EXPAND_CHUNK = 100_000

_M = "__mult"
_D = "__digest"
_B = "__bucket"
_OFF = "__bucket_offset"
_TOT = "__total"
_FIRST = "__first_id"


def date_offsets(df: DataFrame, key: str, secret: str, max_days: int = rules.MAX_SHIFT_DAYS,
                 out: str = "date_shift") -> DataFrame:
    """Adds one offset in ``-max_days .. -1`` days per key, fixed by the secret."""
    shift = -(F.lit(1) + F.pmod(keyed_number(secret, "shift", [key]), F.lit(max_days)))
    return df.withColumn(out, shift.cast("int"))


def _bucket_offsets(numbered: DataFrame, start: int) -> DataFrame:
    """Per bucket: its first ID, the overall row total and the largest
    multiplicity. One row per bucket, so at most 16**BUCKET_HEX_DIGITS rows."""
    sizes = numbered.groupBy(_B).agg(F.sum(_M).alias("__size"), F.max(_M).alias("__max_mult"))
    before = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(
        _B,
        (F.lit(start) + F.coalesce(F.sum("__size").over(before), F.lit(0))).cast("long").alias(_OFF),
        F.sum("__size").over(Window.partitionBy()).cast("long").alias(_TOT),
        "__max_mult",
    )


def row_ids(df: DataFrame, id_col: str, secret: str, start: int, max_value: int | None,
            key_cols: list[str] | None = None, unique: bool = False,
            keep_total: bool = False, tag: str | None = None, content: list[Column] | None = None) -> DataFrame:
    """Numbers every row ``start, start + 1, ...`` with no gap or repeat.

    The order is that of a keyed digest of ``key_cols`` (default: all columns),
    ties broken on the columns themselves, so the numbering is repeatable and
    independent of partitioning. Pass ``unique=True`` when ``key_cols``
    already identify rows; otherwise the rows are stored once, so that the input
    is not recomputed, and very frequent ones are collapsed and expanded back,
    each copy with its own ID. ``content`` gives
    the digest other values than ``key_cols``, such as constants that are added
    to the rows only after numbering. The job fails when an ID would exceed
    ``max_value``.
    """
    cols = list(df.columns)
    keys = list(key_cols) if key_cols else cols
    digest = keyed_digest(secret, tag or id_col, content or keys)
    bucket = digest_number(digest, BUCKET_HEX_DIGITS).cast("int")
    numbered = df.withColumn(_B, bucket)
    collapsed = False
    if not unique:
        texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        numbered = numbered.sortWithinPartitions(*texts) if texts else numbered
        numbered = materialize_table(numbered, os.path.join(new_work_dir(df.sparkSession, "numbering"), "rows"))
        sizes = numbered.groupBy(_B).agg(F.count(F.lit(1)).alias("__size"))
        collapsed = (sizes.agg(F.max("__size")).first()[0] or 0) > EXPAND_CHUNK
    if collapsed:
        numbered = numbered.groupBy(*numbered.columns).agg(F.count(F.lit(1)).alias(_M))
        numbered = materialize_table(numbered, os.path.join(new_work_dir(df.sparkSession, "numbering"), "distinct"))
    else:
        numbered = numbered.withColumn(_M, F.lit(1).cast("long"))
    offsets = _bucket_offsets(numbered, start)
    within = Window.partitionBy(_B).orderBy(F.col(_D), *[F.col(c).asc_nulls_first() for c in keys]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    first = F.col(_OFF) + F.coalesce(F.sum(_M).over(within), F.lit(0))
    placed = numbered.repartition(_B).withColumn(_D, digest)
    ranked = placed.join(F.broadcast(offsets.drop("__max_mult")), _B).withColumn(_FIRST, first.cast("long"))
    if max_value is not None:
        last = F.col(_FIRST) + F.col(_M) - 1
        ranked = ranked.withColumn(
            _FIRST,
            F.when(last > F.lit(max_value),
                   F.raise_error(F.lit(f"{id_col} would exceed its maximum {max_value}"))).otherwise(F.col(_FIRST)),
        )
    extra = [F.col(_TOT).alias("__row_total")] if keep_total else []
    if not collapsed:
        return ranked.select(F.col(_FIRST).alias(id_col), *cols, *extra)
    largest = offsets.agg(F.max("__max_mult")).first()[0] or 0
    return _expand(ranked, id_col, cols, extra, spread=largest > EXPAND_CHUNK)


def _expand(ranked: DataFrame, id_col: str, cols: list[str], extra: list[Column], spread: bool) -> DataFrame:
    """One output row per copy: IDs first .. first + multiplicity - 1.

    Runs of IDs are generated in chunks of at most ``EXPAND_CHUNK``; when some
    row repeats more often than that (``spread``), its chunks are first
    redistributed over tasks so no single task emits a hot row's copies.
    """
    last = F.col(_FIRST) + F.col(_M) - 1
    if not spread:
        return ranked.select(F.explode(F.sequence(F.col(_FIRST), last)).alias(id_col), *cols, *extra)
    chunk = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(_M) - 1) / EXPAND_CHUNK).cast("long")))
    chunks = ranked.select("*", chunk.alias("__chunk")).repartition(F.col(_D), F.col("__chunk"))
    lo = F.col(_FIRST) + F.col("__chunk") * EXPAND_CHUNK
    hi = F.least(lo + EXPAND_CHUNK - 1, last)
    return chunks.select(F.explode(F.sequence(lo, hi)).alias(id_col), *cols, *extra)


def pseudonym_ids(df: DataFrame, key: str, secret: str, out: str = "patid",
                  low: int = rules.PATID_LOW, high: int = rules.PATID_HIGH) -> DataFrame:
    """Gives each distinct key a distinct, random-looking ID in ``[low, high)``.

    Keys are ranked in keyed-digest order and spread evenly over the range
    (``stride = (high - low) // n``) with a keyed jitter inside each stride,
    so IDs cannot collide and reveal nothing without the secret. ``df`` must
    hold each key once.
    """
    ranked = row_ids(df, "__rank", secret, 0, None, key_cols=[key], unique=True, keep_total=True, tag=out)
    stride = F.expr(f"CAST({high - low} AS BIGINT) div __row_total")
    checked_stride = F.when(stride < 1, F.raise_error(F.lit("too many keys for the ID range"))).otherwise(stride)
    jitter = F.pmod(keyed_number(secret, "jitter", [key]), checked_stride)
    value = F.lit(low) + F.col("__rank") * checked_stride + jitter
    return ranked.withColumn(out, value.cast("long")).drop("__rank", "__row_total")
