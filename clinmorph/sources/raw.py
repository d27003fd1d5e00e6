"""Reading the raw extract and external mapping tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinmorph.functions.expressions import empty_to_null
from clinmorph.sources.schemas import RAW, RAW_TABLES

# File types that can be read as a wider declared type without loss.
_WIDENINGS = {
    (T.IntegerType(), T.LongType()),
    (T.ShortType(), T.IntegerType()),
    (T.ShortType(), T.LongType()),
    (T.ByteType(), T.IntegerType()),
    (T.ByteType(), T.LongType()),
    (T.FloatType(), T.DoubleType()),
    (T.IntegerType(), T.DoubleType()),
}


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or holds it in an unreadable type."""


def table_path(location: str, table: str) -> str:
    return os.path.join(location, f"{table}.parquet")


def _check_schema(table: str, found: T.StructType, declared: T.StructType) -> None:
    found_types = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in found_types:
            raise SchemaMismatch(f"{table}: missing column {field.name}")
        have = found_types[field.name]
        if have == field.dataType or (have, field.dataType) in _WIDENINGS:
            continue
        if isinstance(have, T.DecimalType) and isinstance(field.dataType, T.DecimalType):
            if have.scale <= field.dataType.scale and have.precision - have.scale <= (
                field.dataType.precision - field.dataType.scale
            ):
                continue
        if isinstance(have, T.TimestampType) and isinstance(field.dataType, T.TimestampNTZType):
            continue
        raise SchemaMismatch(f"{table}: column {field.name} is {have.simpleString()}, "
                             f"declared {field.dataType.simpleString()}")


def source_scan(spark: SparkSession, location: str, table: str, blank_to_null: bool = True) -> DataFrame:
    """Reads one raw table with its declared schema.

    Declared columns are selected by name and cast to their declared types,
    so Parquet scans read only the columns a job uses. The empty string
    becomes NULL in every text column; strings of spaces are kept.
    """
    return typed_scan(spark.read.parquet(table_path(location, table)), table, blank_to_null)


def typed_scan(df: DataFrame, table: str, blank_to_null: bool = True) -> DataFrame:
    """Projects a read of raw table ``table`` onto its declared schema (see ``source_scan``)."""
    declared = RAW[table]
    _check_schema(table, df.schema, declared)
    cols = []
    for field in declared.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.TimestampNTZType) and not isinstance(df.schema[field.name].dataType,
                                                                             T.TimestampNTZType):
            c = F.to_timestamp_ntz(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
        elif df.schema[field.name].dataType != field.dataType:
            c = c.cast(field.dataType)
        if blank_to_null and isinstance(field.dataType, T.StringType):
            c = empty_to_null(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def load_raw(spark: SparkSession, location: str, tables=None) -> dict[str, DataFrame]:
    """All raw tables of an extract as lazily read DataFrames."""
    return {t: source_scan(spark, location, t) for t in (tables or RAW_TABLES)}


def external_lookup_scan(spark: SparkSession, location: str, fmt: str, schema: T.StructType,
                         options: dict[str, str] | None = None) -> DataFrame:
    """Reads a mapping table kept outside the extract (Parquet, CSV, JSON, ORC)."""
    reader = spark.read.format(fmt).schema(schema)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    df = reader.load(location)
    return df.select(*[
        (empty_to_null(F.col(f.name)) if isinstance(f.dataType, T.StringType) else F.col(f.name)).alias(f.name)
        for f in schema.fields
    ])


def blank_counts(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Row count and number of empty-string text cells of one raw table, in one pass."""
    declared = RAW[table]
    df = spark.read.parquet(table_path(location, table))
    _check_schema(table, df.schema, declared)
    text_cols = [f.name for f in declared.fields if isinstance(f.dataType, T.StringType)]
    blanks = sum(F.coalesce((F.col(c) == F.lit("")).cast("long"), F.lit(0)) for c in text_cols) if text_cols \
        else F.lit(0)
    return df.agg(
        F.lit(table).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(blanks), F.lit(0)).cast("long").alias("empty_strings"),
    )
