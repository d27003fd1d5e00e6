"""Declared-schema scans, external lookups and by-name appends."""

import os
import tempfile

import pytest
from pyspark.sql import types as T

from clinmorph.sources import raw, sinks
from clinmorph.sources.schemas import CDM


def test_scan_rejects_missing_and_mistyped_columns(spark):
    folder = tempfile.mkdtemp(prefix="scan-")
    spark.createDataFrame([("Z1",)], "pat_id string").write.parquet(os.path.join(folder, "patient.parquet"))
    with pytest.raises(raw.SchemaMismatch, match="missing column birth_date"):
        raw.source_scan(spark, folder, "patient")
    spark.createDataFrame([("x",)], "order_med_id string").write.parquet(os.path.join(folder, "med_order_link.parquet"))
    with pytest.raises(raw.SchemaMismatch, match="order_med_id"):
        raw.source_scan(spark, folder, "med_order_link")


def test_scan_widens_types_and_blanks_become_null(spark):
    folder = tempfile.mkdtemp(prefix="scan-")
    spark.createDataFrame([(1, ""), (2, "250.0"), (3, " ")], "pat_enc_csn_id int, icd9_code string").write.parquet(
        os.path.join(folder, "visit_dx.parquet"))
    df = raw.source_scan(spark, folder, "visit_dx")
    assert df.schema["pat_enc_csn_id"].dataType == T.LongType()
    assert sorted((r.pat_enc_csn_id, r.icd9_code) for r in df.collect()) == [(1, None), (2, "250.0"), (3, " ")]
    counts = raw.blank_counts(spark, folder, "visit_dx").first()
    assert (counts.row_count, counts.empty_strings) == (3, 1)


def test_external_lookup_from_csv(spark):
    folder = tempfile.mkdtemp(prefix="lookup-")
    path = os.path.join(folder, "frequency.csv")
    with open(path, "w") as f:
        f.write("code,cdm_code\n1,01\n2,\n")
    schema = T.StructType([T.StructField("code", T.StringType()), T.StructField("cdm_code", T.StringType())])
    rows = raw.external_lookup_scan(spark, path, "csv", schema, {"header": "true"}).collect()
    assert sorted((r.code, r.cdm_code) for r in rows) == [("1", "01"), ("2", None)]


def test_append_binds_columns_by_name(spark):
    folder = tempfile.mkdtemp(prefix="append-")
    target = os.path.join(folder, "death")
    first = spark.createDataFrame([(5, None)], "patid bigint, death_date date")
    sinks.append_table(first, target, CDM["death"])
    shuffled = spark.createDataFrame([("E", 6)], "death_match_confidence string, patid bigint")
    sinks.append_table(shuffled, target, CDM["death"])
    back = spark.read.parquet(target)
    assert back.columns == CDM["death"].fieldNames()
    assert sorted((r.patid, r.death_match_confidence) for r in back.collect()) == [(5, None), (6, "E")]


def test_staging_twice_finds_no_more_empty_text(spark, sf0001):
    from clinmorph.plans import quality

    first_dir, second_dir = tempfile.mkdtemp(prefix="stage1-"), tempfile.mkdtemp(prefix="stage2-")
    first = {r.table_name: (r.row_count, r.empty_strings)
             for r in quality.load_sources(spark, sf0001, first_dir).collect()}
    second = {r.table_name: (r.row_count, r.empty_strings)
              for r in quality.load_sources(spark, first_dir, second_dir).collect()}
    assert {t: c[0] for t, c in first.items()} == {t: c[0] for t, c in second.items()}
    assert all(c[1] == 0 for c in second.values())
    assert sum(c[1] for c in first.values()) > 0


def test_external_map_replaces_a_code_map_domain(spark, sf0001):
    from clinmorph.plans.load import CdmLoad

    folder = tempfile.mkdtemp(prefix="extmap-")
    path = os.path.join(folder, "enc_type.csv")
    with open(path, "w") as f:
        f.write("code,name,cdm_code\n1,Office,ZZ\n")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("code", "name", "cdm_code")])
    external = raw.external_lookup_scan(spark, path, "csv", schema, {"header": "true"})
    load = CdmLoad(spark, sf0001, "test-secret", "SITE1", external_maps={"enc_type": external})  # made-up secret
    types = {r.enc_type for r in load.encounter().select("enc_type").distinct().collect()}
    assert types <= {"ZZ", None} and "ZZ" in types
