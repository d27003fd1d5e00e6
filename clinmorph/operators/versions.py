"""Comparing two states of a table, and keeping a stored table up to date."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinmorph.functions import rules
from clinmorph.functions.expressions import digest_number, serialize
from clinmorph.operators.keys import EXPAND_CHUNK, row_ids
from clinmorph.sources.sinks import child_names, materialize_table, new_work_dir, write_table

# Copies of a compared row that only the earlier table holds, or only the later one.
REMOVED = "greatest(before_rows - after_rows, 0)"
ADDED = "greatest(after_rows - before_rows, 0)"


def compare_rows(before: DataFrame, after: DataFrame, ignore: tuple[str, ...] = ()) -> DataFrame:
    """Each distinct row of two tables with its copies in either: ``before_rows`` and ``after_rows``.

    Rows are equal when all columns but the ignored ones are, NULL equal to
    NULL. Copies are counted before the shuffle, so a row repeated very often
    does not burden one task.
    """
    cols = [c for c in before.columns if c not in ignore]
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = before.select(*cols, one.alias("__b"), none.alias("__a")).unionByName(
        after.select(*cols, none.alias("__b"), one.alias("__a")))
    return both.groupBy(*cols).agg(F.sum("__b").alias("before_rows"), F.sum("__a").alias("after_rows"))


def _changed_days(before: DataFrame, after: DataFrame, day: str) -> DataFrame:
    """The days (NULL is one) whose rows differ in number or in the sums of four parts of their SHA-256 digests.

    One small row per day leaves each task. A sum too large for its type counts as a difference.
    """
    digest = F.sha2(serialize(before.columns), 256)
    parts = [F.lit(1).cast("long"), *[digest_number(F.substring(digest, at, 8), 8) for at in (1, 9, 17, 25)]]
    names = [f"__sum{i}" for i in range(len(parts))]
    signed = [rows.select(F.col(day).alias("__day"), *[(p * sign).alias(n) for n, p in zip(names, parts)])
              for rows, sign in ((before, 1), (after, -1))]
    sums = signed[0].unionByName(signed[1]).groupBy("__day").agg(*[F.try_sum(n).alias(n) for n in names])
    return sums.where(" OR ".join(f"coalesce({n} <> 0, true)" for n in names)).select("__day")


def changed_rows(before: DataFrame, after: DataFrame, ignore: tuple[str, ...] = ()) -> DataFrame:
    """The rows of ``compare_rows`` that one table holds more often than the other.

    Only rows of days on which the tables differ are shuffled, a day being a
    value of the first date column. So a comparison costs what changed, as long
    as changes keep to some days; when every day has one, all rows are compared.
    Both tables are read twice and should be stored ones.
    """
    cols = [f for f in before.schema.fields if f.name not in ignore]
    before, after = (rows.select(*[f.name for f in cols]) for rows in (before, after))
    day = next((f.name for f in cols if isinstance(f.dataType, T.DateType)), None)
    if day:
        # As many rows as there are days in the tables, so they fit every task.
        days = F.broadcast(_changed_days(before, after, day))
        before, after = (rows.join(days, F.col(day).eqNullSafe(F.col("__day")), "left_semi") for rows in (before, after))
    return compare_rows(before, after).where("before_rows <> after_rows")


def total(count: str) -> Column:
    """Sum of a count of copies, 0 over no rows."""
    return F.coalesce(F.sum(F.expr(count)), F.lit(0)).cast("long")


def latest_version(spark: SparkSession, location: str) -> tuple[str | None, str]:
    """The newest ``v=N`` folder whose write ended, if any, and the folder for the next version."""
    versions = sorted(int(n.split("=", 1)[1]) for n in child_names(spark, location) if n.startswith("v="))
    complete = [v for v in versions if "_SUCCESS" in child_names(spark, os.path.join(location, f"v={v}"))]
    newest = os.path.join(location, f"v={complete[-1]}") if complete else None
    return newest, os.path.join(location, f"v={versions[-1] + 1 if versions else 1}")


def _copies(rows: DataFrame, count: Column) -> DataFrame:
    """``count`` copies of each row, generated in chunks."""
    cols = [c for c in rows.columns if c not in ("before_rows", "after_rows")]
    chunks = rows.select(*cols, count.alias("__n")).where("__n > 0").withColumn(
        "__from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__n") - 1, F.lit(EXPAND_CHUNK).cast("long"))))
    size = F.least(F.col("__n") - F.col("__from"), F.lit(EXPAND_CHUNK)).cast("int")
    return chunks.withColumn("__copy", F.explode(F.array_repeat(F.lit(True), size))).select(*cols)


def update_table(location: str, rows: DataFrame, secret: str, id_col: str | None = None) -> dict[str, int]:
    """Brings a stored table to the state ``rows`` and reports what changed.

    Stored rows that are still right keep their place and their ``id_col``.
    New rows are appended, numbered after the largest stored ID. Only when
    rows changed or vanished is the table written anew, as its next version.
    The stored rows themselves decide what is missing, so an update that
    stopped part way is completed by repeating it, and repeating a finished
    one changes nothing.
    """
    spark = rows.sparkSession
    current, following = latest_version(spark, location)
    if not current:
        # Nothing to compare with: all rows are new.
        new = row_ids(rows.drop(id_col), id_col, secret, *rules.ID_RANGES[id_col]) if id_col else rows
        added = materialize_table(new.select(*rows.columns), following).count()
        return {"first_rows": 0, "added_rows": added, "removed_rows": 0, "row_count": added}
    stored = spark.read.parquet(current)
    ignore = (id_col,) if id_col else ()
    work = new_work_dir(spark, "update")
    rows = materialize_table(rows, os.path.join(work, "rows"))
    changes = materialize_table(changed_rows(stored, rows, ignore), os.path.join(work, "changes"))
    added, removed = changes.agg(total(ADDED), total(REMOVED)).first()
    first_rows = stored.count()
    if added or removed:
        content = [c for c in rows.columns if c not in ignore]
        new = _copies(changes, F.expr(f"IF({REMOVED} > 0, after_rows, {ADDED})"))
        if id_col:
            start, maximum = rules.ID_RANGES[id_col]
            top = stored.agg(F.max(id_col)).first()[0]
            new = row_ids(new, id_col, secret, start if top is None else top + 1, maximum)
        new = new.select(*rows.columns)
        if not removed:
            write_table(new, current, mode="append")
        else:
            # Whole rows compare as structs, in which NULL equals NULL.
            gone = changes.where(f"{REMOVED} > 0").select(F.struct(*content).alias("__gone"))
            kept = stored.join(gone, F.struct(*[stored[c] for c in content]) == F.col("__gone"), "left_anti")
            write_table(kept.unionByName(new), following)
    return {"first_rows": first_rows, "added_rows": added, "removed_rows": removed,
            "row_count": first_rows + added - removed}
