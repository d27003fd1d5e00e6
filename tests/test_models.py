"""Models beat trivial baselines on held-out rows."""

from pyspark.sql import functions as F

from clinmorph.plans import models, runs


def test_abnormal_flag_model_beats_majority_on_held_out_rows(spark, sf001):
    scored = runs.abnormal_flag_model(spark, sf001)
    test = scored.where(F.col("split") == "test")
    stats = test.agg(F.avg((F.col("predicted_abnormal") == F.col("label")).cast("double")).alias("acc"),
                     F.avg("label").alias("rate")).first()
    majority = max(stats.rate, 1 - stats.rate)
    assert stats.acc > majority
    assert scored.where(F.col("split") == "unlabeled").where(F.col("p_abnormal").isNull()).count() == 0


def test_readmission_scores_are_probabilities(spark, sf001):
    scored = runs.readmission_risk_model(spark, sf001)
    assert scored.where((F.col("risk") < 0) | (F.col("risk") > 1) | F.col("risk").isNull()).count() == 0
    assert scored.select("encounterid").distinct().count() == scored.count()
    last = runs.new_load(spark, sf001).raw["visit"].agg(F.to_date(F.max("contact_date"))).first()[0]
    source_day = F.date_sub("admit_date", F.col("date_shift"))
    late = scored.join(runs.patient_crosswalk(spark, sf001), "patid").where(source_day > F.date_sub(F.lit(last), 30))
    assert late.count() > 0 and late.where("label = 0").count() == 0


def test_readmission_risk_follows_what_it_depends_on(spark):
    """Invented stays: patients with earlier inpatient stays come back three times in four, others one time in ten."""
    rows = []
    for i in range(2000):
        earlier = i % 2
        back = i // 2 % 4 < 3 if earlier else i // 2 % 10 == 0
        inputs = [float(earlier) if c == "prior_inpatient" else float(i * 7 % 11) for c in models.READMISSION_INPUTS]
        rows.append((i, i, None, None if i % 50 == 0 else float(back), "test" if i % 5 == 0 else "train", *inputs))
    schema = "encounterid long, patid long, admit_date date, label double, split string, "
    stays = spark.createDataFrame(rows, schema + ", ".join(f"{c} double" for c in models.READMISSION_INPUTS))
    means = {r.earlier: r.risk for r in models.readmission_risk_model(stays).where("split = 'test'").groupBy(
        (F.col("encounterid") % 2).alias("earlier")).agg(F.avg("risk").alias("risk")).collect()}
    assert means[0] < 0.25 and means[1] > 0.6


def test_vital_clusters_cover_patients_once(spark, sf001):
    clusters = runs.vitals_patient_clusters(spark, sf001)
    assert clusters.select("patid").distinct().count() == clusters.count()
    assert 2 <= clusters.select("cluster").distinct().count() <= 5


def test_unlike_patients_fall_into_different_clusters(spark):
    columns = ", ".join(f"mean_{c} double" for c in models.VITAL_MEANS)
    people = [(i, *[(100.0 if i % 2 else 50.0) + i % 7] * 5) for i in range(60)] + [(99, *[None] * 5)]
    found = {r.patid: r.cluster for r in models.vitals_patient_clusters(spark.createDataFrame(people, f"patid long, {columns}"), k=2).collect()}
    assert 99 not in found and len({found[i] for i in range(0, 60, 2)}) == len({found[i] for i in range(1, 60, 2)}) == 1
    assert found[0] != found[1]


def test_lab_quantiles_within_rank_bound(spark, sf001):
    """Each estimate equals a value whose rank is within q*n +/- max(1, 0.01*n) of the sorted values."""
    from collections import defaultdict

    estimates = {r.lab_loinc: r for r in runs.lab_value_quantiles(spark, sf001).collect()}
    values = defaultdict(list)
    for r in runs.lab_result(spark, sf001).where(F.col("result_num").isNotNull()).select(
            "lab_loinc", F.col("result_num").cast("double").alias("v")).collect():
        values[r.lab_loinc].append(r.v)
    assert set(estimates) == set(values)
    for loinc, vals in values.items():
        vals.sort()
        n = len(vals)
        est = estimates[loinc]
        assert est.n == n
        slack = max(1.0, 0.01 * n)
        for q, got in ((0.05, est.p05), (0.5, est.p50), (0.95, est.p95)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and any(abs(rank - q * n) <= slack for rank in ranks), (loinc, q, got)
