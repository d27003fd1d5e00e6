"""Jobs around the release of research tables: profile, disclosure risk, coarsened tables, counts for
publication, new patient IDs and study copies."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinmorph.operators.keys import pseudonym_ids, row_ids
from clinmorph.plans.analytics import diagnosis_categories
from clinmorph.plans.later_loads import ROW_NUMBERS
from clinmorph.sources.sinks import materialize_table, new_work_dir

#: Patients who share all released values, at least.
LEAST_GROUP = 11
_NO_YEAR = -(1 << 31)


def research_table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs, the codes for missing information, and distinct values.

    All columns are counted in one pass as (column, value) pairs, which are
    combined before the shuffle. Most values are IDs and dates, so these travel
    as whole numbers and only the others as text. Columns of empty tables get a row as well.
    """
    parts, columns = [], []
    for table, rows in tables.items():
        cells = []
        for field in rows.schema.fields:
            kind, value = field.dataType, F.col(field.name)
            number, text = F.lit(None).cast("long"), F.lit(None).cast("string")
            if isinstance(kind, T.DateType):
                number = F.unix_date(value).cast("long")
            elif isinstance(kind, T.IntegralType):
                number = value.cast("long")
            else:
                # Adding 0.0 turns the negative zero into zero, which is the same value.
                text = (value + F.lit(0.0) if isinstance(kind, T.DoubleType) else value).cast("string")
            cells.append(F.struct(F.lit(len(columns)).alias("column"), number.alias("number"), text.alias("text")))
            columns.append((len(columns), table, field.name, isinstance(kind, T.StringType)))
        parts.append(rows.select(F.inline(F.array(*cells))))
    values = reduce(DataFrame.unionByName, parts).groupBy("column", "number", "text").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("number").isNotNull() | F.col("text").isNotNull()
    counted = values.groupBy("column").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(~known, F.col("n"))).alias("null_rows"),
        *[F.sum(F.when(F.col("text") == code, F.col("n"))).alias(f"{code.lower()}_rows") for code in ("NI", "UN", "OT")],
        F.count_if(known).alias("distinct_values"))
    listed = tables[next(iter(tables))].sparkSession.createDataFrame(
        columns, "column int, table_name string, column_name string, is_text boolean")

    def number(name: str, applies=F.lit(True)):
        return F.when(applies, F.coalesce(name, F.lit(0))).otherwise(0).cast("long").alias(name)

    return listed.join(counted, "column", "left").select(
        "table_name", "column_name", number("row_count"), number("null_rows"),
        *[number(c, F.col("is_text")) for c in ("ni_rows", "un_rows", "ot_rows")], number("distinct_values"))


def disclosure_risk(patient: DataFrame, demographic: DataFrame, patient_crosswalk: DataFrame) -> DataFrame:
    """Per released patient, how many released patients share all facts that an acquaintance may know.

    These are the years of birth and death and the sets of sex, ethnicity and
    race values. A ``group_size`` of 1 marks a patient who can be singled out.
    The result holds source keys.
    """
    # A struct keeps NULL as a value of the set.
    sets = [F.sort_array(F.collect_set(F.struct(c))).alias(c) for c in ("sex", "hispanic", "race")]
    known = demographic.groupBy("patid").agg(*sets).join(patient_crosswalk, "patid").join(
        patient, F.col("patid_ide") == F.col("pat_id"))
    facts = known.select("pat_id", F.struct(F.year("birth_date").alias("born"), F.year("death_date").alias("died"),
                                            "sex", "hispanic", "race").alias("facts"))
    sizes = facts.groupBy("facts").agg(F.count(F.lit(1)).alias("group_size"))
    return facts.join(sizes, "facts").select("pat_id", "group_size")


def _cut_groups(facts: DataFrame, least: int) -> DataFrame:
    """Cuts each group of ``facts(group, year, sexes, hispanics, races, n, open)`` in two, where one
    fact allows it: between two years, or one text from all others. The most even cut is taken."""
    texts = ["sexes", "hispanics", "races"]
    none = F.lit(None)
    values = facts.where("open").select("group", "n", F.inline(F.array(
        F.struct(F.lit("").alias("fact"), F.col("year").alias("number"), none.cast("string").alias("text")),
        *[F.struct(F.lit(c).alias("fact"), none.cast("int").alias("number"), F.col(c).alias("text")) for c in texts])))
    sides = values.groupBy("group", "fact", "number", "text").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy("group", "fact")
    up_to = whole.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sides = sides.withColumn("total", F.sum("n").over(whole)).withColumn("side", F.when(F.col("fact") == "", F.sum("n").over(up_to)).otherwise(F.col("n")))
    smaller = F.least("side", F.col("total") - F.col("side"))
    cuts = sides.where(smaller >= least).groupBy("group").agg(F.min(F.struct((-smaller).alias("order"), "fact", "number", "text")).alias("cut"))
    inside = F.when(F.col("cut.fact") == "", F.col("year") <= F.col("cut.number"))
    for c in texts:
        inside = inside.when(F.col("cut.fact") == c, F.col(c) == F.col("cut.text"))
    cut = facts.join(cuts, "group", "left")
    return cut.select(F.concat("group", F.when(inside, "0").when(~inside, "1").otherwise("")).alias("group"),
                      "year", *texts, "n", F.col("cut").isNotNull().alias("open"))


def demographic_release(demographic: DataFrame, least: int = LEAST_GROUP) -> DataFrame:
    """The demographic table in groups of at least ``least`` patients who share all released values.

    A patient's facts are the year of birth and the sets of sex, ethnicity and
    race values. All patients start as one group, and groups are cut in two
    until no single fact can cut one with ``least`` patients on both sides.
    Each round cuts all groups at once, over the counts of each combination of
    facts; how many there are depends on the codes and not on the patients.
    With fewer than ``least`` patients in all there are no rows.
    """
    texts = {"sexes": "sex", "hispanics": "hispanic", "races": "race"}
    facts = ["year", *texts]
    patients = demographic.groupBy("patid").agg(
        F.coalesce(F.year(F.min("birth_date")), F.lit(_NO_YEAR)).alias("year"),
        *[F.array_join(F.sort_array(F.collect_set(c)), "+").alias(name) for name, c in texts.items()])
    work, rounds = new_work_dir(demographic.sparkSession, "release"), 0
    patients = materialize_table(patients, f"{work}/patients")
    groups = patients.groupBy(*facts).agg(F.count(F.lit(1)).alias("n")).select(F.lit("").alias("group"), *facts, "n", F.lit(True).alias("open"))
    while True:
        groups, rounds = materialize_table(_cut_groups(groups, least).coalesce(1), f"{work}/{rounds}"), rounds + 1
        if groups.where("open").isEmpty():
            break
    year = lambda c: F.nullif(c, F.lit(_NO_YEAR))
    released = groups.groupBy("group").agg(
        F.sum("n").alias("n"), year(F.min("year")).alias("birth_year_from"), year(F.max("year")).alias("birth_year_to"),
        *[F.sort_array(F.collect_set(c)).alias(f"all_{c}") for c in texts]).where(F.col("n") >= least).drop("n")
    return patients.join(groups.select(*facts, "group"), facts).join(released, "group").select(
        "patid", "birth_year_from", "birth_year_to", *[F.col(f"all_{c}").alias(c) for c in texts])


def _published(counts: DataFrame, above: list[str], key: str, least: int) -> DataFrame:
    """The rows of ``counts`` that can be shown next to the total of their group ``above``.

    Rows of fewer than ``least`` patients are withheld. A single one could be
    worked out from the total, so the smallest others follow until two or more
    rows are withheld that hold ``least`` patients together. In order of size,
    the withheld rows thus come first.
    """
    group = Window.partitionBy(*above)
    smaller = group.orderBy("patients", F.col(key).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    hidden = (F.count(F.lit(1)).over(smaller) >= 2) & (F.sum("patients").over(smaller) >= least)
    marked = counts.withColumn("__shown", (F.col("patients") >= least) & ((F.min("patients").over(group) >= least) | hidden))
    return marked.where("__shown").drop("__shown")


def diagnosis_counts_release(diagnosis: DataFrame, demographic: DataFrame, least: int = LEAST_GROUP) -> DataFrame:
    """Patients per diagnosis category (level 1), also by sex (2) and by sex and decade of birth (3).

    No count below ``least`` is shown, nor can one be worked out by taking the
    others from their total. Patients without a demographic row are not
    counted. A patient has one sex (the smallest value) and one decade, so
    each level adds up to the one above.
    """
    born = (F.floor(F.year(F.min("birth_date")) / 10) * 10).cast("int")
    people = demographic.groupBy("patid").agg(F.min("sex").alias("sex"), born.alias("decade"))
    held = diagnosis_categories(diagnosis).withColumnRenamed("cat", "category").distinct().join(people, "patid")
    cells = held.groupBy("category", "sex", "decade").agg(F.count(F.lit(1)).alias("patients"))
    cells = materialize_table(cells, os.path.join(new_work_dir(diagnosis.sparkSession, "counts"), "cells"))

    def added_up(*by: str) -> DataFrame:
        return cells.groupBy(*by).agg(F.sum("patients").alias("patients"))

    categories = added_up("category").where(F.col("patients") >= least)
    sexes = _published(added_up("category", "sex").join(categories.select("category"), "category", "left_semi"),
                       ["category"], "sex", least)
    shown = sexes.select(F.col("category").alias("__category"), F.col("sex").alias("__sex"))
    under = cells.join(shown, (F.col("category") == F.col("__category")) & F.col("sex").eqNullSafe(F.col("__sex")), "left_semi")
    decades = _published(under, ["category", "sex"], "decade", least)
    levels = [rows.withColumn("level", F.lit(n)) for n, rows in enumerate((categories, sexes, decades), 1)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), levels).select(
        "level", "category", "sex", "decade", "patients")


def rotate_patient_ids(tables: dict[str, DataFrame], crosswalks: dict[str, DataFrame], new_secret: str,
                       research_dir: str, crosswalk_dir: str) -> DataFrame:
    """Gives every patient a new research ID, fixed by ``new_secret``, in all tables.

    Writes the re-keyed research tables to ``research_dir``, and to
    ``crosswalk_dir`` the crosswalks with the new IDs and the mapping
    ``patient_rotation`` from old to new ones. Dates, offsets and all other
    IDs stay. The tables given are only read, so a rotation that stopped part
    way can be started again and ends with the same tables.

    Returns the mapping with ``research_rows``, the rows that carry the new ID.
    """
    if not new_secret:
        raise ValueError("a new secret is required")
    if os.path.abspath(research_dir) == os.path.abspath(crosswalk_dir):
        raise ValueError("crosswalks must be stored apart from the research tables")
    old = crosswalks["patient_crosswalk"].withColumnRenamed("patid", "old_patid")
    keyed = materialize_table(pseudonym_ids(old, "patid_ide", new_secret, out="new_patid"),
                              os.path.join(crosswalk_dir, "patient_keys"))
    for name, rows in crosswalks.items():
        if name == "patient_crosswalk":
            rows = keyed.select("patid_ide", F.col("new_patid").alias("patid"), "date_shift")
        materialize_table(rows, os.path.join(crosswalk_dir, name))
    ids, carried = keyed.select("old_patid", "new_patid"), []
    for name, rows in tables.items():
        new = rows.join(ids, rows["patid"] == ids["old_patid"], "left").select(
            *[F.col("new_patid").alias(c) if c == "patid" else rows[c] for c in rows.columns])
        stored = materialize_table(new, os.path.join(research_dir, name))
        carried.append(stored.groupBy("patid").agg(F.count(F.lit(1)).alias("n")))
    counts = reduce(DataFrame.unionByName, carried).groupBy(F.col("patid").alias("new_patid")).agg(F.sum("n").alias("n"))
    mapping = ids.join(counts, "new_patid", "left").select(
        "old_patid", "new_patid", F.coalesce("n", F.lit(0)).cast("long").alias("research_rows"))
    return materialize_table(mapping, os.path.join(crosswalk_dir, "patient_rotation"))


#: IDs that link the research tables; a study gets its own.
LINKING_IDS = ("patid", "encounterid", "providerid")


def study_extract(tables: dict[str, DataFrame], cohort: DataFrame, study_secret: str, extract_dir: str,
                  mapping_dir: str) -> DataFrame:
    """Writes a study's own copy of the research tables, with the rows of its cohort only.

    Patients, encounters and providers get study IDs that follow from
    ``study_secret``, so the copies of two studies cannot be joined by ID. Row
    numbers start at 1 in each table, in an order that only the secret
    explains. All else stays as it is. ``mapping_dir`` gets a table per ID,
    and one per table with row numbers, that leads back from the study's
    numbers to the old ones; keep it apart from the extract.

    One row per table: ``row_count`` and distinct ``patients`` of the extract.
    """
    if not study_secret:
        raise ValueError("a study secret is required")
    if os.path.abspath(extract_dir) == os.path.abspath(mapping_dir):
        raise ValueError("the mapping to old IDs must be stored apart from the extract")
    spark = cohort.sparkSession
    work = new_work_dir(spark, "study")
    # Stored first, so that Spark knows how small a cohort is and need not shuffle whole tables for it.
    chosen = materialize_table(cohort.select("patid").distinct(), os.path.join(work, "cohort"))
    kept = {name: materialize_table(rows.join(chosen, "patid", "left_semi").select(*rows.columns), os.path.join(work, name))
            for name, rows in tables.items()}
    mappings = {}
    for column in LINKING_IDS:
        used = [rows.select(column) for rows in kept.values() if column in rows.columns]
        if used:
            ids = reduce(DataFrame.unionByName, used).where(F.col(column).isNotNull()).distinct()
            mappings[column] = materialize_table(pseudonym_ids(ids, column, study_secret, out=f"study_{column}"),
                                                 os.path.join(mapping_dir, column))
    counts = []
    for name, rows in kept.items():
        new_ids = {column: mappings[column] for column in LINKING_IDS if column in rows.columns}
        number = ROW_NUMBERS.get(name)
        if number:
            numbered = row_ids(rows.select(number), f"study_{number}", study_secret, 1, None, key_cols=[number], unique=True)
            new_ids[number] = materialize_table(numbered, os.path.join(mapping_dir, name))
        copy = rows
        for column, mapping in new_ids.items():
            copy = copy.join(mapping, column, "left").drop(column).withColumnRenamed(f"study_{column}", column)
        stored = materialize_table(copy.select(*rows.columns), os.path.join(extract_dir, name))
        counts.append((name, *stored.agg(F.count(F.lit(1)), F.count_distinct("patid")).first()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint, patients bigint")
