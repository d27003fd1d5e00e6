"""Analyses over the research tables.

All of them work on research keys and shifted dates only. Per-patient
sequence questions (intervals, episodes, readmissions, concurrent
prescriptions) first reduce a patient's rows to one row per patient-day, so
the per-patient window sorts at most one row per calendar day even for a
patient who holds a third of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinmorph.operators.asof import last_known
from clinmorph.operators.cooccurrence import pair_counts

INPATIENT_TYPES = ["IP", "EI"]


def _count() -> F.Column:
    return F.count(F.lit(1))


def _distinct_count(df: DataFrame, group: list, value: str, out: str) -> DataFrame:
    """Exact distinct count per group, in two aggregation steps with map-side de-duplication."""
    pairs = df.select(*group, value).distinct()
    return pairs.groupBy(*[F.col(g) if isinstance(g, str) else g for g in group]).agg(
        F.count(F.col(value)).alias(out))


# --- summaries -----------------------------------------------------------------------

def encounter_volume(encounter: DataFrame) -> DataFrame:
    """Encounters and distinct patients per encounter type and admission year."""
    e = encounter.select("enc_type", F.year("admit_date").alias("admit_year"), "patid")
    return e.groupBy("enc_type", "admit_year").agg(_count().alias("encounters"),
                                                   F.count_distinct("patid").alias("patients"))


def demographic_summary(demographic: DataFrame) -> DataFrame:
    """Patients and rows per recoded sex, ethnicity and race combination."""
    return demographic.groupBy("sex", "hispanic", "race").agg(
        F.count_distinct("patid").alias("patients"), _count().alias("rows"))


def top_diagnoses(diagnosis: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` diagnosis codes held by the most distinct patients."""
    per_dx = diagnosis.where(F.col("dx").isNotNull()).groupBy("dx").agg(
        F.count_distinct("patid").alias("patients"), _count().alias("rows"))
    order = [F.col("patients").desc(), F.col("dx").asc()]
    top = per_dx.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "dx", "patients", "rows")


def lab_loinc_summary(lab_result: DataFrame) -> DataFrame:
    """Result counts, numeric range and mean, and abnormal rows per lab test code."""
    value = F.col("result_num").cast("double")
    return lab_result.groupBy("lab_loinc").agg(
        _count().alias("results"), F.count("result_num").alias("numeric_results"),
        F.min(value).alias("min_value"), F.max(value).alias("max_value"), F.avg(value).alias("mean_value"),
        F.count(F.when(F.col("abn_ind") != F.lit("NI"), 1)).alias("abnormal"))


def vital_summary_by_year(vital: DataFrame) -> DataFrame:
    """Yearly means of height, weight and blood pressure."""
    return vital.groupBy(F.year("measure_date").alias("measure_year")).agg(
        _count().alias("rows"), F.count_distinct("patid").alias("patients"),
        F.avg("ht").alias("mean_ht"), F.avg("wt").alias("mean_wt"),
        F.avg("systolic").alias("mean_systolic"), F.avg("diastolic").alias("mean_diastolic"))


def prescribing_coverage(prescribing: DataFrame) -> DataFrame:
    """Yearly share of prescriptions with a drug concept, a mapped frequency and a start date."""
    return prescribing.groupBy(F.year("order_date").alias("order_year")).agg(
        _count().alias("rows"), F.count_distinct("patid").alias("patients"),
        F.count("rxnorm_cui").alias("with_rxnorm"),
        F.count(F.when(F.col("rx_frequency") == F.lit("NI"), 1)).alias("frequency_ni"),
        F.count(F.when(F.col("start_date").isNull(), 1)).alias("null_start"))


def procedure_volume(procedures: DataFrame) -> DataFrame:
    """Monthly procedure rows, distinct codes and patients per code type."""
    return procedures.groupBy("px_type", F.trunc("admit_date", "month").alias("admit_month")).agg(
        _count().alias("rows"), F.count_distinct("px").alias("distinct_codes"),
        F.count_distinct("patid").alias("patients"))


def condition_duration(condition: DataFrame) -> DataFrame:
    """Days from report to resolution per condition code."""
    days = condition.where(F.col("report_date").isNotNull() & F.col("resolve_date").isNotNull()).select(
        "condition", F.datediff("resolve_date", "report_date").alias("days"))
    return days.groupBy("condition").agg(_count().alias("n"), F.min("days").alias("min_days"),
                                         F.max("days").alias("max_days"), F.avg("days").alias("mean_days"))


def lab_unit_variants(lab_result: DataFrame) -> DataFrame:
    """Lab test codes reported in more than one unit, with the dominant unit and its share."""
    per_unit = lab_result.where(F.col("result_unit").isNotNull()).groupBy("lab_loinc", "result_unit").agg(
        _count().alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("result_unit").alias("unit")))
    per_test = per_unit.groupBy("lab_loinc").agg(
        _count().alias("units"), best.alias("best"), F.sum("n").alias("with_unit"))
    return per_test.where(F.col("units") >= 2).select(
        "lab_loinc", "units", F.col("best.unit").alias("top_unit"),
        (-F.col("best.neg_n") / F.col("with_unit")).cast("double").alias("top_share"))


def approx_distinct_patients_by_dx(diagnosis: DataFrame) -> DataFrame:
    """Distinct patients per diagnosis code.

    Counted exactly in two steps (distinct code-patient pairs, then pairs per
    code), which meets any stated error bound and shuffles only distinct
    pairs.
    """
    return _distinct_count(diagnosis.where(F.col("dx").isNotNull()), ["dx"], "patid", "patients_est")


def lab_value_quantiles(lab_result: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of numeric results per lab test code.

    ``percentile_approx`` keeps a mergeable quantile summary per group, with a
    rank error of at most ``n / accuracy``.
    """
    values = lab_result.where(F.col("result_num").isNotNull()).select(
        "lab_loinc", F.col("result_num").cast("double").alias("v"))
    q = F.percentile_approx("v", [0.05, 0.5, 0.95], accuracy)
    per_test = values.groupBy("lab_loinc").agg(_count().alias("n"), q.alias("q"))
    return per_test.select("lab_loinc", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                           F.col("q")[2].alias("p95"))


def frequent_cpt_codes(procedures: DataFrame, share: float = 0.005) -> DataFrame:
    """Procedure codes making up at least ``share`` of all procedure rows, with their counts."""
    total = procedures.count()
    per_px = procedures.groupBy("px").agg(_count().alias("rows_est"))
    return per_px.where(F.col("px").isNotNull() & (F.col("rows_est") >= F.lit(share * total)))


# --- per-patient profiles and cohorts -------------------------------------------------

def patient_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per patient with encounters: admission range and row counts in every research table."""
    base = tables["encounter"].groupBy("patid").agg(
        F.min("admit_date").alias("first_admit_date"), F.max("admit_date").alias("last_admit_date"),
        _count().alias("encounters"))
    counted = {"diagnoses": "diagnosis", "procedures": "procedures", "prescriptions": "prescribing",
               "lab_results": "lab_result", "vitals": "vital", "conditions": "condition"}
    out = base
    for column, table in counted.items():
        per = tables[table].groupBy("patid").agg(_count().alias(column))
        out = out.join(per, "patid", "left")
    dead = tables["death"].select("patid").distinct().withColumn("deceased", F.lit(True))
    out = out.join(dead, "patid", "left")
    return out.select("patid", "first_admit_date", "last_admit_date", "encounters",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counted],
                      F.coalesce(F.col("deceased"), F.lit(False)).alias("deceased"))


def dx_prefix_cohort(diagnosis: DataFrame, prefix: str = "250") -> DataFrame:
    """Patients with a diagnosis code starting with ``prefix`` and their first such date."""
    hits = diagnosis.where(F.col("dx").startswith(prefix))
    return hits.groupBy("patid").agg(
        F.min("admit_date").alias("first_dx_date"), F.count_distinct("encounterid").alias("encounters"),
        F.count_distinct("dx").alias("codes"), _count().alias("rows"))


def most_common_loinc(lab_result: DataFrame) -> str | None:
    """The lab test code with the most rows, ties to the smallest code."""
    top = (lab_result.where(F.col("lab_loinc").isNotNull()).groupBy("lab_loinc").agg(_count().alias("n"))
           .orderBy(F.col("n").desc(), F.col("lab_loinc").asc()).limit(1).collect())
    return top[0]["lab_loinc"] if top else None


def cohort_lab_followup(cohort: DataFrame, lab_result: DataFrame, loinc: str | None, days: int = 90) -> DataFrame:
    """Whether and when each cohort patient had the lab test within ``days`` after the first diagnosis."""
    labs = lab_result.where(F.col("lab_loinc") == F.lit(loinc) if loinc is not None else F.lit(False))
    per_day = labs.where(F.col("specimen_date").isNotNull()).groupBy("patid", "specimen_date").agg(
        _count().alias("n"))
    c = cohort.select("patid", "first_dx_date")
    joined = c.join(per_day, "patid", "left")
    in_window = (F.col("specimen_date") >= F.col("first_dx_date")) & (
        F.col("specimen_date") <= F.date_add(F.col("first_dx_date"), days))
    return joined.groupBy("patid", "first_dx_date").agg(
        F.coalesce(F.sum(F.when(in_window, F.col("n"))), F.lit(0)).cast("long").alias("followups"),
        F.min(F.when(in_window, F.col("specimen_date"))).alias("first_followup_date"))


def lab_value_trend(lab_result: DataFrame) -> DataFrame:
    """First and last numeric result per patient and test code, and their change."""
    rows = lab_result.where(F.col("result_num").isNotNull() & F.col("specimen_date").isNotNull()).select(
        "patid", "lab_loinc", "specimen_date", F.coalesce("specimen_time", F.lit("")).alias("t"),
        F.col("result_num").cast("double").alias("v"))
    per = rows.groupBy("patid", "lab_loinc").agg(
        _count().alias("n"),
        F.min(F.struct("specimen_date", "t", "v")).alias("first"),
        F.max(F.struct("specimen_date", "t", "v")).alias("last"))
    return per.where(F.col("n") >= 2).select(
        "patid", "lab_loinc", "n",
        F.col("first.specimen_date").alias("first_date"), F.col("first.v").alias("first_value"),
        F.col("last.specimen_date").alias("last_date"), F.col("last.v").alias("last_value"),
        (F.col("last.v") - F.col("first.v")).alias("change"))


def provider_panel(encounter: DataFrame, diagnosis: DataFrame, procedures: DataFrame) -> DataFrame:
    """Patients, encounters, diagnosis rows and procedure rows per research provider."""
    enc = encounter.select("encounterid", "providerid", "patid")
    base = enc.groupBy("providerid").agg(F.count_distinct("patid").alias("patients"), _count().alias("encounters"))
    out = base
    for column, table in (("diagnoses", diagnosis), ("procedures", procedures)):
        per_enc = table.groupBy("encounterid").agg(_count().alias("n"))
        per_provider = per_enc.join(enc.select("encounterid", "providerid"), "encounterid").groupBy(
            "providerid").agg(F.sum("n").alias(column))
        out = out.join(per_provider, "providerid", "left")
    return out.select("providerid", "patients", "encounters",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("diagnoses", "procedures")])


# --- per-patient sequences ---------------------------------------------------------

def encounter_intervals(encounter: DataFrame) -> DataFrame:
    """Each encounter with the patient's previous encounter and the days since it.

    Order within a patient: admit_date, admit_time, encounterid, NULLs first.
    The order is resolved on three bounded levels: encounters of one patient
    at the same minute (by ID), minutes within a patient-day (at most 1,440
    rows), and days within a patient (one row per day). So no window holds all
    of a patient's encounters, however many there are.
    """
    e = encounter.select("encounterid", "patid", "admit_date", F.coalesce("admit_time", F.lit("")).alias("t"))
    same_minute = Window.partitionBy("patid", "admit_date", "t").orderBy("encounterid")
    e = e.withColumn("__prev_in_minute", F.lag("encounterid").over(same_minute)).withColumn(
        "__pos_in_minute", F.row_number().over(same_minute))

    minutes = e.groupBy("patid", "admit_date", "t").agg(F.max("encounterid").alias("__last"))
    in_day = Window.partitionBy("patid", "admit_date").orderBy("t")
    minutes = minutes.select(
        F.col("patid").alias("__m_patid"), F.col("admit_date").alias("__m_date"), F.col("t").alias("__m_t"),
        F.lag("__last").over(in_day).alias("__prev_minute_last"),
        F.row_number().over(in_day).alias("__minute_pos"))

    days = e.groupBy("patid", "admit_date").agg(F.max(F.struct("t", "encounterid")).alias("__last"))
    across = Window.partitionBy("patid").orderBy(F.col("admit_date").asc_nulls_first())
    days = days.select(
        F.col("patid").alias("__d_patid"), F.col("admit_date").alias("__d_date"),
        F.lag(F.col("__last.encounterid")).over(across).alias("__prev_day_last"),
        F.lag("admit_date").over(across).alias("__prev_day"))

    same_day = (F.col("patid") == F.col("__d_patid")) & F.col("admit_date").eqNullSafe(F.col("__d_date"))
    same_min = ((F.col("patid") == F.col("__m_patid")) & F.col("admit_date").eqNullSafe(F.col("__m_date"))
                & (F.col("t") == F.col("__m_t")))
    joined = e.join(minutes, same_min, "left").join(days, same_day, "left")
    first_in_minute = F.col("__pos_in_minute") == 1
    first_in_day = first_in_minute & (F.col("__minute_pos") == 1)
    same_day_gap = F.when(F.col("admit_date").isNotNull(), F.lit(0))
    return joined.select(
        "encounterid", "patid", "admit_date",
        F.when(first_in_day, F.col("__prev_day_last"))
        .when(first_in_minute, F.col("__prev_minute_last"))
        .otherwise(F.col("__prev_in_minute")).alias("prev_encounterid"),
        F.when(first_in_day, F.datediff("admit_date", "__prev_day")).otherwise(same_day_gap)
        .cast("int").alias("days_since_prev"),
    )


def readmission_30d(encounter: DataFrame, days: int = 30) -> DataFrame:
    """For each inpatient encounter, the next inpatient admission 1 to ``days`` days later."""
    inpatient = encounter.where(F.col("enc_type").isin(*INPATIENT_TYPES) & F.col("admit_date").isNotNull()).select(
        "encounterid", "patid", "admit_date")
    per_day = inpatient.groupBy("patid", "admit_date").agg(F.min("encounterid").alias("__first"))
    w = Window.partitionBy("patid").orderBy("admit_date")
    nxt = per_day.select("patid", "admit_date", F.lead("admit_date").over(w).alias("__next_day"),
                         F.lead("__first").over(w).alias("__next_first"))
    joined = inpatient.join(nxt, ["patid", "admit_date"])
    gap = F.datediff("__next_day", "admit_date")
    hit = gap.isNotNull() & (gap <= days)
    return joined.select("encounterid", "patid", "admit_date",
                         F.when(hit, F.col("__next_first")).alias("readmit_encounterid"),
                         F.when(hit, gap).cast("int").alias("days_to_readmit"))


def enrollment_episodes(encounter: DataFrame, gap_days: int = 365) -> DataFrame:
    """Episodes of care separated by gaps longer than ``gap_days`` between admissions."""
    per_day = encounter.where(F.col("admit_date").isNotNull()).groupBy("patid", "admit_date").agg(
        _count().alias("n"), F.max("discharge_date").alias("last_discharge"))
    w = Window.partitionBy("patid").orderBy("admit_date")
    starts = per_day.withColumn(
        "__new", F.coalesce((F.datediff("admit_date", F.lag("admit_date").over(w)) > gap_days).cast("int"),
                            F.lit(1)))
    numbered = starts.withColumn("episode_no", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("patid", F.col("episode_no").cast("int").alias("episode_no")).agg(
        F.min("admit_date").alias("start_date"),
        F.coalesce(F.max("last_discharge"), F.max("admit_date")).alias("end_date"),
        F.sum("n").cast("long").alias("encounters"))


def concurrent_prescriptions(prescribing: DataFrame) -> DataFrame:
    """Largest number of prescriptions active on one day per patient, and the first such day.

    A sweep over start and end events: +1 on the start day, -1 the day after
    the end, summed per patient-day, then a running sum per patient.
    """
    active = prescribing.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                               & (F.col("end_date") >= F.col("start_date")))
    events = active.select("patid", F.col("start_date").alias("day"), F.lit(1).alias("d")).unionByName(
        active.select("patid", F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("d")))
    per_day = events.groupBy("patid", "day").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("patid").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = per_day.withColumn("active", F.sum("d").over(w))
    best = running.groupBy("patid").agg(F.min(F.struct((-F.col("active")).alias("neg"), F.col("day"))).alias("b"))
    return best.select("patid", (-F.col("b.neg")).cast("long").alias("max_active"),
                       F.col("b.day").alias("first_peak_date"))


# --- co-occurrence -----------------------------------------------------------------

def _shared_items(held: DataFrame, item: str, least: int) -> DataFrame:
    """The distinct rows of ``held(patid, item)`` whose item ``least`` patients hold. No other item can be in a pair that so many share."""
    held = held.distinct()
    return held.join(held.groupBy(item).agg(_count().alias("__n")).where(F.col("__n") >= least).select(item), item, "left_semi")


def diagnosis_categories(diagnosis: DataFrame) -> DataFrame:
    """``(patid, cat)`` per diagnosis row: the first three characters of its code, where it has as many."""
    category = F.substring(F.upper(F.trim(F.col("dx"))), 1, 3)
    return diagnosis.where(F.col("dx").isNotNull()).select("patid", category.alias("cat")).where(F.length("cat") == 3)


def comorbidity_pairs(diagnosis: DataFrame, min_patients: int = 5) -> DataFrame:
    """Pairs of three-character diagnosis categories held together by at least ``min_patients`` patients."""
    held = _shared_items(diagnosis_categories(diagnosis), "cat", min_patients)
    return pair_counts(held, "patid", "cat", "cat_a", "cat_b", "patients", min_patients)


def provider_shared_patients(encounter: DataFrame, min_patients: int = 3) -> DataFrame:
    """Pairs of providers who have seen at least ``min_patients`` of the same patients."""
    seen = encounter.select("patid", "providerid")
    held = _shared_items(seen, "providerid", min_patients)
    return pair_counts(held, "patid", "providerid", "providerid_a", "providerid_b", "shared_patients", min_patients)


def _ranked(people: DataFrame, buckets: int = 1024) -> DataFrame:
    """Numbers the people of each stratum 0, 1, ... in an order that only their IDs decide.

    Counts per hash bucket give each bucket its first number, so a stratum
    that holds most people is still numbered by many tasks.
    """
    spread = people.withColumn("__order", F.xxhash64("patid")).withColumn("__bucket", F.pmod("__order", F.lit(buckets)))
    before = Window.partitionBy("sex", "born").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = spread.groupBy("sex", "born", "__bucket").agg(_count().alias("__n")).select(
        "sex", "born", "__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__first"))
    within = Window.partitionBy("sex", "born", "__bucket").orderBy("__order", "patid")
    return spread.join(firsts, ["sex", "born", "__bucket"]).withColumn(
        "rank", F.col("__first") + F.row_number().over(within) - 1).drop("__order", "__bucket", "__first")


def matched_controls(cohort: DataFrame, demographic: DataFrame, encounter: DataFrame, per_case: int = 4) -> DataFrame:
    """Up to ``per_case`` patients outside the cohort for each cohort patient, of the same sex and birth year.

    Candidates have a demographic row and an encounter. Within a sex and year
    they are dealt to the cases in turn, so no candidate serves two cases and
    the cases' shares differ by at most one. Patients without a birth year
    take no part.
    """
    people = demographic.groupBy("patid").agg(F.min("sex").alias("sex"), F.min(F.year("birth_date")).alias("born")).where(
        F.col("born").isNotNull())
    cases = _ranked(people.join(cohort.select("patid", F.col("first_dx_date").alias("index_date")), "patid"))
    seen = encounter.select("patid").distinct()
    candidates = _ranked(people.join(cohort, "patid", "left_anti").join(seen, "patid", "left_semi"))
    sizes = cases.groupBy("sex", "born").agg(_count().alias("__cases"))
    dealt = candidates.join(sizes, ["sex", "born"]).where(F.col("rank") < F.col("__cases") * per_case).select(
        F.col("patid").alias("control_patid"), "sex", "born", (F.col("rank") % F.col("__cases")).alias("rank"))
    return dealt.join(cases, ["sex", "born", "rank"]).select("control_patid", F.col("patid").alias("case_patid"), "index_date")


# --- treatment in context ----------------------------------------------------------------

def _minute(day: str, time: str) -> F.Column:
    """Whole minutes since 1970 of a research date and its ``HH:mm`` time."""
    return F.unix_date(day) * F.lit(1440).cast("long") + F.substring(time, 1, 2).cast("int") * 60 + F.substring(time, 4, 2).cast("int")


def lab_before_prescription(prescribing: DataFrame, lab_result: DataFrame) -> DataFrame:
    """For every prescription, the patient's latest numeric result of each lab test when it was ordered.

    Shows what the prescriber could know, for example the kidney function
    before a drug that needs it. A result of the same minute is known, the
    largest if there are several. Prescriptions of one patient and minute look
    up the same results, so these are found once.
    """
    orders = prescribing.select("prescribingid", "patid", "order_date", _minute("order_date", "order_time").alias("at"))
    results = lab_result.select("patid", "lab_loinc", _minute("result_date", "result_time").alias("at"),
                                F.col("result_num").cast("double").alias("value"))
    known = last_known(orders, results, "patid", "lab_loinc", "at", "value")
    return orders.join(known, ["patid", "at"]).select(
        "prescribingid", "lab_loinc", "value",
        (F.unix_date("order_date") - F.floor(F.col("known_at") / 1440)).cast("int").alias("days_before"))


def condition_treatments(condition: DataFrame, prescribing: DataFrame) -> DataFrame:
    """Patients who take a drug while they have a condition, per condition code and drug concept.

    ``started`` counts those who began the drug on a day on which they had the
    condition. An entry without an end goes on. A patient's overlapping
    entries of one condition are merged first, so however often a condition is
    noted, each prescription meets few periods of it.
    """
    without_end = F.lit("9999-12-31").cast("date")

    def periods(rows: DataFrame, code: str, first: str, last: str) -> DataFrame:
        spans = rows.select("patid", F.col(code).alias(code), F.col(first).alias("first"), F.coalesce(last, without_end).alias("last"))
        return spans.where("first <= last").groupBy("patid", code, "first").agg(F.max("last").alias("last"))

    earlier = Window.partitionBy("patid", "condition").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    up_to = Window.partitionBy("patid", "condition").orderBy("first")
    held = periods(condition, "condition", "report_date", "resolve_date").withColumn(
        "new", F.coalesce(F.col("first") > F.max("last").over(earlier), F.lit(True)).cast("int")).withColumn("period", F.sum("new").over(up_to))
    held = held.groupBy("patid", "condition", "period").agg(F.min("first").alias("ill"), F.max("last").alias("well"))
    taken = periods(prescribing, "rxnorm_cui", "start_date", "end_date")
    meeting = held.join(taken, "patid").where("first <= well AND ill <= last")
    per_patient = meeting.groupBy("condition", "rxnorm_cui", "patid").agg(F.max(F.col("first") >= F.col("ill")).alias("started"))
    return per_patient.groupBy("condition", "rxnorm_cui").agg(_count().alias("patients"), F.count_if("started").alias("started"))


def survival_by_diagnosis(diagnosis: DataFrame, encounter: DataFrame, death: DataFrame) -> DataFrame:
    """Share of patients still alive each time one died, counted from the first diagnosis of a category.

    Patients who did not die count as at risk until their last encounter. Only
    one row per category and day reaches a window, however many patients it has.
    """
    category = F.substring(F.upper(F.trim(F.col("dx"))), 1, 3)
    entered = diagnosis.select("patid", category.alias("category"), "admit_date").where(
        (F.length("category") == 3) & F.col("admit_date").isNotNull()).groupBy("category", "patid").agg(F.min("admit_date").alias("entered"))
    seen = encounter.groupBy("patid").agg(F.max("admit_date").alias("seen"))
    died = death.groupBy("patid").agg(F.min("death_date").alias("died"))
    time = F.date_diff(F.coalesce("died", "seen"), "entered")
    left = entered.join(seen, "patid", "left").join(died, "patid", "left").select("category", time.alias("day"), F.col("died").isNotNull().alias("dead"))
    days = left.where(F.col("day") >= 0).groupBy("category", "day").agg(_count().alias("n"), F.count_if("dead").alias("deaths"))
    in_category = Window.partitionBy("category")
    at_risk = F.sum("n").over(in_category.orderBy(F.desc("day")))
    deaths = days.withColumn("at_risk", at_risk).where("deaths > 0")
    survival = F.product(1 - F.col("deaths") / F.col("at_risk")).over(in_category.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    return deaths.select("category", "day", "at_risk", "deaths", survival.alias("survival"))


def lab_unit_factors(lab_result: DataFrame) -> DataFrame:
    """Estimated factor between a lab test's main unit and each other unit in which it is reported.

    Three quantiles of the values in both units are divided by each other.
    Nearly equal factors mean a clear conversion, and nearly 1 two spellings of
    one unit; factors far apart mean that no factor fits. The quantiles come
    from mergeable sketches, so values are read once and never sorted.
    """
    parts = (0.25, 0.5, 0.75)
    units = lab_result.select("lab_loinc", "result_unit", F.col("result_num").cast("double").alias("value")).dropna().groupBy(
        "lab_loinc", "result_unit").agg(_count().alias("n"), F.percentile_approx("value", list(parts), 10000).alias("q"))
    main = units.groupBy("lab_loinc").agg(F.min(F.struct((-F.col("n")).alias("order"), "result_unit", "q")).alias("main"))
    return units.join(main, "lab_loinc").where(F.col("result_unit") != F.col("main.result_unit")).select(
        "lab_loinc", "result_unit", F.col("main.result_unit").alias("main_unit"), "n",
        *[F.try_divide(F.col("main.q")[k], F.col("q")[k]).alias(f"factor_{int(part * 100)}") for k, part in enumerate(parts)])
