"""Data-quality reports on the raw extract and on the load.

They measure what the load would silently drop or repair: repeated rows,
dangling references, unmapped codes, unreadable values and impossible dates.
Counting is done on pre-aggregated keys wherever a join follows, so a key
carried by a third of all rows reaches the join as one row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinmorph.functions import expressions as X
from clinmorph.functions import rules
from clinmorph.operators.versions import ADDED, REMOVED, changed_rows, total
from clinmorph.plans.codemaps import CodeMaps, multi_mapped_codes
from clinmorph.sources.raw import blank_counts, table_path, typed_scan
from clinmorph.sources.schemas import RAW, RAW_TABLES
from clinmorph.sources.sinks import materialize_table, write_table


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- staging ---------------------------------------------------------------------

def load_sources(spark: SparkSession, source_dir: str, staging_dir: str, tables=RAW_TABLES) -> DataFrame:
    """Reads every raw table with its declared schema and writes a typed staging copy.

    Returns one row per table with its row count and the number of empty
    text cells that became NULL (counted on the raw text columns only). A
    missing or mistyped column fails the job.
    """
    reports = []
    for table in tables:
        typed_scan(spark.read.parquet(table_path(source_dir, table)), table).write.mode("overwrite").parquet(
            os.path.join(staging_dir, f"{table}.parquet"))
        reports.append(blank_counts(spark, source_dir, table))
    return _union(reports)


def lookup_map_check(code_map: DataFrame) -> DataFrame:
    """Codes of single-valued maps that map to several rows; empty when the maps are usable."""
    return multi_mapped_codes(code_map)


# --- repeats and references ------------------------------------------------------

def source_duplicates(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and repeated rows of every raw table (NULL equals NULL)."""
    parts = []
    for table, df in raw.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(groups.agg(
            F.lit(table).alias("table_name"),
            F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ).withColumn("repeated_rows", F.col("row_count") - F.col("distinct_rows")))
    return _union(parts)


# (child table, child column, parent table, parent column)
REFERENCES = [
    ("visit_dx", "pat_enc_csn_id", "visit", "pat_enc_csn_id"),
    ("social_history", "pat_enc_csn_id", "visit", "pat_enc_csn_id"),
    ("charge_txn", "pat_enc_csn_id", "visit", "pat_enc_csn_id"),
    ("med_order", "pat_enc_csn_id", "visit", "pat_enc_csn_id"),
    ("lab_order", "pat_enc_csn_id", "visit", "pat_enc_csn_id"),
    ("problem", "problem_ept_csn", "visit", "pat_enc_csn_id"),
    ("lab_component", "order_proc_id", "lab_order", "order_proc_id"),
    ("med_order_link", "order_med_id", "med_order", "order_med_id"),
    ("patient_race", "pat_id", "patient", "pat_id"),
    ("visit", "pat_id", "patient", "pat_id"),
    ("problem", "pat_id", "patient", "pat_id"),
    ("charge_txn", "int_pat_id", "patient", "pat_id"),
]


def reference_counts(child: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Total, NULL and dangling references of one child column.

    The child is first reduced to (value, rows), so the join sees each
    distinct reference once.
    """
    per_value = child.groupBy(F.col(column).alias("__ref")).agg(F.count(F.lit(1)).alias("__n"))
    keys = parent_keys.select(F.col(parent_keys.columns[0]).alias("__ref")).distinct().withColumn("__hit", F.lit(1))
    joined = per_value.join(keys, "__ref", "left")
    return joined.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("__ref").isNull(), F.col("__n"))), F.lit(0)).cast("long").alias("null_rows"),
        F.coalesce(F.sum(F.when(F.col("__ref").isNotNull() & F.col("__hit").isNull(), F.col("__n"))),
                   F.lit(0)).cast("long").alias("orphan_rows"),
    )


def orphan_references(raw: dict[str, DataFrame]) -> DataFrame:
    """Missing and dangling references between raw tables."""
    parts = []
    for child, column, parent, parent_col in REFERENCES:
        counts = reference_counts(raw[child], column, raw[parent].select(parent_col))
        parts.append(counts.select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                                   F.lit(parent).alias("parent_table"), "total_rows", "null_rows", "orphan_rows"))
    return _union(parts)


# (domain, source table, source column)
CODE_SOURCES = [
    ("sex", "patient", "sex_c"),
    ("ethnic_group", "patient", "ethnic_group_c"),
    ("race", "patient_race", "patient_race_c"),
    ("tobacco_user", "social_history", "tobacco_user_c"),
    ("enc_type", "visit", "enc_type_c"),
    ("frequency", "med_order", "hv_discr_freq_id"),
    ("lab_test", "lab_component", "component_id"),
    ("medication", "med_order", "medication_id"),
]
# Domains where a NULL source value is itself a code (mapped by a NULL-code row).
NULL_IS_CODE = {"enc_type"}


def unmapped_codes(raw: dict[str, DataFrame], maps: CodeMaps) -> DataFrame:
    """Source codes with no code map row of their domain, with their row counts."""
    parts = []
    for domain, table, column in CODE_SOURCES:
        values = raw[table].select(X.as_code_text(column).alias("code"))
        if domain not in NULL_IS_CODE:
            values = values.where(F.col("code").isNotNull())
        per_code = values.groupBy("code").agg(F.count(F.lit(1)).alias("rows"))
        known = maps.domain(domain).select(F.col("code").alias("__known")).distinct()
        missing = per_code.join(known, F.col("code").eqNullSafe(F.col("__known")), "left_anti")
        parts.append(missing.select(F.lit(domain).alias("domain"), "code", "rows"))
    return _union(parts)


def invalid_procedure_codes(charge_txn: DataFrame) -> DataFrame:
    """Billing codes that fit no procedure code shape, per feed."""
    counted = charge_txn.groupBy("feed", "cpt_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("tx_type_c") == F.lit(rules.CHARGE_TX_TYPE), 1)).alias("charge_rows"),
    )
    return counted.where(X.procedure_code_type("cpt_code") == F.lit(rules.PROCEDURE_CODE_ERROR))


def unparsable_heights(visit: DataFrame) -> DataFrame:
    """Height texts that cannot be read as feet and inches, with their visit counts."""
    heights = visit.where(F.col("height").isNotNull()).groupBy("height").agg(F.count(F.lit(1)).alias("rows"))
    return heights.where(X.height_inches("height").isNull())


def vital_plausibility(visit: DataFrame) -> DataFrame:
    """Visits per implausible or incomplete vital-sign rule."""
    ht = X.height_inches("height")
    checks = {
        "zero_weight": F.col("weight") == F.lit(0.0),
        "bp_inverted": F.col("bp_systolic") < F.col("bp_diastolic"),
        "bp_partial": F.col("bp_systolic").isNull() != F.col("bp_diastolic").isNull(),
        "height_unreadable": F.col("height").isNotNull() & ht.isNull(),
        "bmi_without_weight": F.col("bmi").isNotNull() & F.col("weight").isNull(),
    }
    counts = visit.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in checks.items()])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).alias("visits")) for name in checks])).alias("r"))
    return stacked.select("r.rule", "r.visits").where(F.col("visits") > 0)


# --- dates -----------------------------------------------------------------------

def events_after_death(patient: DataFrame, visit: DataFrame) -> DataFrame:
    """Patients with visits on a calendar day after their recorded death (source keys and dates)."""
    deaths = patient.where(F.col("death_date").isNotNull()).select(
        "pat_id", F.to_date("death_date").alias("death_date"))
    days = visit.where(F.col("contact_date").isNotNull() & F.col("pat_id").isNotNull()).groupBy(
        "pat_id", F.to_date("contact_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    after = days.join(deaths, "pat_id").where(F.col("day") > F.col("death_date"))
    return after.groupBy("pat_id", "death_date").agg(
        F.sum("n").cast("long").alias("visits_after"), F.max("day").alias("last_contact_date"))


EXTRACT_DATE = "2026-01-01 00:00:00"
EARLIEST_PLAUSIBLE = "1900-01-01 00:00:00"
DATED_TABLES = ["patient", "visit", "charge_txn", "med_order", "lab_order", "lab_component", "problem"]


def _rule_rows(table: str, counts: DataFrame, names: list[tuple[str, str]]) -> DataFrame:
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                 F.col(f"{col}__{rule}").cast("long").alias("rows"))
        for col, rule in names])).alias("r"))
    return stacked.select("r.*")


def implausible_dates(raw: dict[str, DataFrame], extract_date: str = EXTRACT_DATE) -> DataFrame:
    """Timestamps in the future, before 1900, or in reversed order, per table and column."""
    future = F.lit(extract_date).cast("timestamp_ntz")
    early = F.lit(EARLIEST_PLAUSIBLE).cast("timestamp_ntz")
    parts = []
    for table in DATED_TABLES:
        ts_cols = [f.name for f in RAW[table].fields if isinstance(f.dataType, T.TimestampNTZType)]
        aggs, names = [], []
        for c in ts_cols:
            aggs.append(F.count(F.when(F.col(c) >= future, 1)).alias(f"{c}__future"))
            aggs.append(F.count(F.when(F.col(c) < early, 1)).alias(f"{c}__before_1900"))
            names += [(c, "future"), (c, "before_1900")]
        parts.append(_rule_rows(table, raw[table].agg(*aggs), names))

    def reversed_rows(table: str, column: str, df: DataFrame, later: str, earlier: str) -> DataFrame:
        n = df.agg(F.count(F.when(F.col(later) < F.col(earlier), 1)).alias(f"{column}__reversed"))
        return _rule_rows(table, n, [(column, "reversed")])

    parts.append(reversed_rows("patient", "death_date", raw["patient"], "death_date", "birth_date"))
    parts.append(reversed_rows("problem", "resolved_date", raw["problem"], "resolved_date", "noted_date"))
    parts.append(reversed_rows("med_order", "order_end_time", raw["med_order"], "order_end_time",
                               "order_start_time"))
    parts.append(reversed_rows("visit", "contact_date", raw["visit"], "contact_date", "checkin_time"))
    def weighted_reversed(table: str, column: str, per_value: DataFrame, later: str, earlier: str) -> DataFrame:
        n = per_value.agg(F.coalesce(F.sum(F.when(F.col(later) < F.col(earlier), F.col("__n"))), F.lit(0))
                          .alias(f"{column}__reversed"))
        return _rule_rows(table, n, [(column, "reversed")])

    # Cross-table rules compare against the partner row after reducing each side to
    # (key, timestamp, rows), so a hot patient or order reaches the join once per timestamp.
    births = raw["patient"].select("pat_id", F.col("birth_date").alias("__birth"))
    contacts = raw["visit"].where(F.col("contact_date").isNotNull()).groupBy("pat_id", "contact_date").agg(
        F.count(F.lit(1)).alias("__n"))
    parts.append(weighted_reversed("visit", "contact_date", contacts.join(births, "pat_id"), "contact_date",
                                   "__birth"))
    orders = raw["lab_order"].select("order_proc_id", F.col("ordering_date").alias("__ordered"))
    results = raw["lab_component"].where(F.col("result_date").isNotNull()).groupBy(
        "order_proc_id", "result_date").agg(F.count(F.lit(1)).alias("__n"))
    parts.append(weighted_reversed("lab_component", "result_date", results.join(orders, "order_proc_id"),
                                   "result_date", "__ordered"))
    counted = _union(parts).groupBy("table_name", "column_name", "rule").agg(F.sum("rows").cast("long").alias("rows"))
    return counted.where(F.col("rows") > 0)


def lab_turnaround(lab_component: DataFrame, lab_order: DataFrame) -> DataFrame:
    """Hours from lab order to final result per component, on source times."""
    final = lab_component.where((F.col("result_status_c") == F.lit(rules.FINAL_RESULT_STATUS))
                                & F.col("result_date").isNotNull()).select("order_proc_id", "component_id",
                                                                            "result_date")
    orders = lab_order.where(F.col("ordering_date").isNotNull()).select("order_proc_id", "ordering_date")
    hours = final.join(orders, "order_proc_id").select(
        "component_id",
        (F.timestamp_diff("MICROSECOND", F.col("ordering_date"), F.col("result_date")) / 3.6e9).alias("hours"))
    return hours.groupBy("component_id").agg(
        F.count(F.lit(1)).alias("results"), F.avg("hours").alias("mean_hours"), F.max("hours").alias("max_hours"),
        F.avg((F.col("hours") > 24).cast("double")).alias("over_24h"))


# --- lab rows left out of the research table ----------------------------------

QUARANTINE_REASONS = ["not_final", "no_order", "wrong_order_type", "unmapped_test", "no_encounter", "not_usable"]


def lab_quarantine_rows(lab_component: DataFrame, lab_order: DataFrame, maps: CodeMaps,
                        hub: DataFrame) -> DataFrame:
    """Every lab component row the research table leaves out, with the first rule it fails."""
    orders = lab_order.select("order_proc_id", F.col("pat_enc_csn_id").alias("__visit"), "order_type_c",
                              F.lit(True).alias("__has_order"))
    tests = maps.domain("lab_test").select(F.col("code").alias("__test")).distinct().withColumn(
        "__mapped", F.lit(True))
    loaded = hub.select(F.col("pat_enc_csn_id").alias("__visit")).withColumn("__loaded", F.lit(True))
    joined = (
        lab_component.join(orders, "order_proc_id", "left")
        .join(tests, X.as_code_text("component_id") == F.col("__test"), "left")
        .join(loaded, "__visit", "left")
    )
    reason = (
        F.when(F.coalesce(F.col("result_status_c") != F.lit(rules.FINAL_RESULT_STATUS), F.lit(True)),
               F.lit("not_final"))
        .when(F.col("__has_order").isNull(), F.lit("no_order"))
        .when(~F.coalesce(F.col("order_type_c").isin(*rules.LAB_ORDER_TYPES), F.lit(False)),
              F.lit("wrong_order_type"))
        .when(F.col("__mapped").isNull(), F.lit("unmapped_test"))
        .when(F.col("__loaded").isNull(), F.lit("no_encounter"))
        .when(~X.result_usable("ord_num_value", "ord_value"), F.lit("not_usable"))
    )
    return joined.select(reason.alias("reason"), *lab_component.columns).where(F.col("reason").isNotNull())


def lab_quarantine(quarantined: DataFrame) -> DataFrame:
    return quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


# --- streamed against batch lab results -----------------------------------------

def lab_result_drift(streamed: DataFrame, batch: DataFrame, differences_dir: str) -> DataFrame:
    """Per lab test code, how the streamed and the batch lab result table agree, row numbers aside.

    ``matched_rows`` are in both, ``missing_rows`` only in the batch table and
    ``extra_rows`` only in the streamed one; copies count. The differing rows
    are written to ``differences_dir`` with their side and number of copies.
    """
    differing = changed_rows(batch, streamed, ignore=("lab_result_cm_id",)).select(
        F.expr("IF(before_rows > after_rows, 'batch', 'stream')").alias("side"),
        F.expr("abs(before_rows - after_rows)").alias("copies"), *[c for c in batch.columns if c != "lab_result_cm_id"])
    differing = materialize_table(differing, os.path.join(differences_dir, "differences"))
    # A batch row that is not missing is matched.
    none = F.lit(0).cast("long")
    counted = batch.groupBy("lab_loinc").agg(F.count(F.lit(1)).alias("batch_rows")).select(
        "*", none.alias("missing_rows"), none.alias("extra_rows"))
    counted = counted.unionByName(differing.select(
        "lab_loinc", none.alias("batch_rows"), F.expr("IF(side = 'batch', copies, 0)").alias("missing_rows"),
        F.expr("IF(side = 'stream', copies, 0)").alias("extra_rows")))
    return counted.groupBy("lab_loinc").agg(
        total("batch_rows - missing_rows").alias("matched_rows"), total("missing_rows").alias("missing_rows"),
        total("extra_rows").alias("extra_rows"))
