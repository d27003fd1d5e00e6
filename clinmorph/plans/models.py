"""Models learnt from the extract and the research tables with Spark MLlib.

Training and scoring are distributed MLlib pipelines over DataFrames. Splits
into training and held-out rows are a keyed hash of an entity key (order,
patient), so they are repeatable and a patient never sits on both sides.
Features are built with aggregations and joins; per-patient history uses one
row per patient-day before any window.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinmorph.functions import expressions as X
from clinmorph.functions import rules

HELD_OUT_PERCENT = 20
SEED = 7


def _split(key: str) -> F.Column:
    """'test' for a fixed fifth of the key's values, 'train' otherwise."""
    bucket = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(100))
    return F.when(bucket < HELD_OUT_PERCENT, F.lit("test")).otherwise(F.lit("train"))


def _probability(col: str = "probability") -> F.Column:
    return vector_to_array(F.col(col))[1]


# --- abnormal lab flags -----------------------------------------------------------

ABNORMAL_FLAGS = [2, 3, 4, 5, 6, 7]
NORMAL_FLAG = 1
#: Length of the vector in which each test and each unit text has its hashed place.
NAME_SLOTS = 1 << 14


def abnormal_flag_features(lab_component: DataFrame, code_map: DataFrame) -> DataFrame:
    """Numeric lab results with their test, unit, bounds and a 0/1 abnormal label.

    The label is NULL where the flag is missing or unmapped; those rows are
    the ones the model audits. Values are standardised by the mean and
    deviation of their test among training rows only; 0 for a test without any.
    """
    tests = code_map.where(F.col("domain") == "lab_test").select(
        F.col("code").alias("__code"), F.col("cdm_code").alias("lab_loinc")).dropDuplicates(["__code"])
    sentinel = F.lit(rules.QUALITATIVE_SENTINEL).cast("decimal(18,4)")
    rows = lab_component.where(F.col("ord_num_value").isNotNull() & (F.col("ord_num_value") != sentinel))
    rows = rows.join(tests, X.as_code_text("component_id") == F.col("__code"), "left")
    value = F.col("ord_num_value").cast("double")
    low = X.range_low_value("reference_low").try_cast("double")
    high = X.range_high_value("reference_high").try_cast("double")
    label = (F.when(F.col("result_flag_c").isin(*ABNORMAL_FLAGS), F.lit(1.0))
             .when(F.col("result_flag_c") == F.lit(NORMAL_FLAG), F.lit(0.0)))
    feats = rows.select(
        "order_proc_id", "component_id", "result_flag_c",
        F.coalesce("lab_loinc", F.lit("unmapped")).alias("test"),
        F.coalesce(X.normalize_unit("reference_unit"), F.lit("none")).alias("unit"),
        value.alias("value"), low.alias("low"), high.alias("high"), label.alias("label"),
        _split("order_proc_id").alias("split"))
    per_test = feats.where(F.col("split") == "train").groupBy("test").agg(F.avg("value").alias("__mean"), F.stddev("value").alias("__sd"))
    return feats.join(per_test, "test", "left").withColumns({
        "below_low": F.coalesce((F.col("value") < F.col("low")).cast("double"), F.lit(0.0)),
        "above_high": F.coalesce((F.col("value") > F.col("high")).cast("double"), F.lit(0.0)),
        "has_bounds": (F.col("low").isNotNull() | F.col("high").isNotNull()).cast("double"),
        "z_value": F.coalesce((F.col("value") - F.col("__mean")) / F.nullif("__sd", F.lit(0.0)), F.lit(0.0)),
    }).drop("__mean", "__sd")


def abnormal_flag_model(features: DataFrame) -> DataFrame:
    """Learns P(abnormal) from labelled rows and scores every row.

    Output: one row per numeric lab result with its split (train, test, or
    unlabeled for missing flags), label, probability and 0/1 prediction.
    """
    names = FeatureHasher(inputCols=["test", "unit"], outputCol="names", numFeatures=NAME_SLOTS)
    assemble = VectorAssembler(inputCols=["below_low", "above_high", "has_bounds", "z_value", "names"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    train = features.where((F.col("split") == "train") & F.col("label").isNotNull())
    model = Pipeline(stages=[names, assemble, lr]).fit(train)
    scored = model.transform(features.fillna({"label": -1.0}))
    split = F.when(F.col("label") < 0, F.lit("unlabeled")).otherwise(F.col("split"))
    return scored.select(
        "order_proc_id", "component_id", "test", "value", "result_flag_c",
        split.alias("split"), F.when(F.col("label") >= 0, F.col("label")).alias("label"),
        _probability().alias("p_abnormal"), F.col("prediction").alias("predicted_abnormal"))


# --- 30-day readmission risk ------------------------------------------------------

READMISSION_DAYS = 30


def readmission_features(encounter: DataFrame, diagnosis: DataFrame, procedures: DataFrame,
                         prescribing: DataFrame, lab_result: DataFrame, demographic: DataFrame,
                         readmissions: DataFrame, observed: DataFrame) -> DataFrame:
    """Per inpatient index encounter: prior history, the index stay's activity, and the label.

    ``observed(patid, observed_until)`` gives the last day on which an
    encounter of a patient would have been seen. The label is NULL where no
    readmission was seen, but fewer than 30 days could be.
    """
    per_day = encounter.where(F.col("admit_date").isNotNull()).groupBy("patid", "admit_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("enc_type").isin("IP", "EI"), 1)).alias("n_ip"))
    w = Window.partitionBy("patid").orderBy("admit_date").rowsBetween(Window.unboundedPreceding, -1)
    history = per_day.select(
        "patid", "admit_date",
        F.coalesce(F.sum("n").over(w), F.lit(0)).cast("double").alias("prior_encounters"),
        F.coalesce(F.sum("n_ip").over(w), F.lit(0)).cast("double").alias("prior_inpatient"),
        F.datediff("admit_date", F.lag("admit_date").over(Window.partitionBy("patid").orderBy("admit_date")))
        .cast("double").alias("days_since_prev_day"))

    def per_encounter(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("encounterid").agg(F.count(F.lit(1)).cast("double").alias(name))

    labs = lab_result.groupBy("encounterid").agg(
        F.count(F.lit(1)).cast("double").alias("lab_count"),
        F.count(F.when(F.col("abn_ind") != "NI", 1)).cast("double").alias("abnormal_lab_count"))
    births = demographic.groupBy("patid").agg(F.min("birth_date").alias("birth_date"))
    label = F.when(F.col("readmit_encounterid").isNotNull(), F.lit(1.0)).when(
        F.date_add("admit_date", READMISSION_DAYS) <= F.col("observed_until"), F.lit(0.0))
    index = readmissions.join(observed, "patid", "left").select("encounterid", "patid", "admit_date", label.alias("label"))
    feats = (index.join(history, ["patid", "admit_date"], "left")
             .join(per_encounter(diagnosis, "dx_count"), "encounterid", "left")
             .join(per_encounter(procedures, "px_count"), "encounterid", "left")
             .join(per_encounter(prescribing, "rx_count"), "encounterid", "left")
             .join(labs, "encounterid", "left")
             .join(births, "patid", "left"))
    age = (F.datediff("admit_date", "birth_date") / 365.25).alias("age")
    counts = ["dx_count", "px_count", "rx_count", "lab_count", "abnormal_lab_count"]
    return feats.select("encounterid", "patid", "admit_date", "label", "prior_encounters", "prior_inpatient",
                        "days_since_prev_day", age, *[F.coalesce(c, F.lit(0.0)).alias(c) for c in counts],
                        _split("patid").alias("split"))


READMISSION_INPUTS = ["prior_encounters", "prior_inpatient", "days_since_prev_day", "age", "dx_count", "px_count",
                      "rx_count", "lab_count", "abnormal_lab_count"]


def readmission_risk_model(features: DataFrame) -> DataFrame:
    """Learns a 30-day readmission risk from the encounters with a label and scores every index encounter."""
    impute = Imputer(inputCols=READMISSION_INPUTS, outputCols=[f"{c}_f" for c in READMISSION_INPUTS],
                     strategy="median")
    assemble = VectorAssembler(inputCols=[f"{c}_f" for c in READMISSION_INPUTS], outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    train = features.where((F.col("split") == "train") & F.col("label").isNotNull())
    model = Pipeline(stages=[impute, assemble, scale, lr]).fit(train)
    return model.transform(features).select("encounterid", "patid", "admit_date", "split", "label",
                                            _probability().alias("risk"))


# --- patient vital-sign clusters --------------------------------------------------

VITAL_MEANS = ["ht", "wt", "original_bmi", "systolic", "diastolic"]


def vital_profiles(vital: DataFrame) -> DataFrame:
    """Per patient: mean height, weight, BMI and blood pressure over their vital rows."""
    return vital.groupBy("patid").agg(*[F.avg(c).alias(f"mean_{c}") for c in VITAL_MEANS])


def vitals_patient_clusters(profiles: DataFrame, k: int = 5) -> DataFrame:
    """K-means clusters of patients on standardised mean vitals (missing means imputed)."""
    cols = [f"mean_{c}" for c in VITAL_MEANS]
    usable = profiles.where(F.greatest(*[F.col(c).isNotNull().cast("int") for c in cols]) == 1)
    impute = Imputer(inputCols=cols, outputCols=[f"{c}_f" for c in cols], strategy="median")
    assemble = VectorAssembler(inputCols=[f"{c}_f" for c in cols], outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[impute, assemble, scale, kmeans]).fit(usable)
    return model.transform(usable).select("patid", F.col("cluster").cast("int").alias("cluster"), *cols)
