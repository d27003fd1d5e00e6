"""Whole-load laws: repeatable, restartable, and crosswalks kept apart."""

import os
import tempfile

import pytest

from clinmorph import cli
from clinmorph.plans import load
from clinmorph.plans.codemaps import MultiMappedCode
from clinmorph.sources.raw import load_raw
from clinmorph.sources.schemas import CDM_TABLES, CROSSWALK

SECRET = "test-secret"  # made up for the test


def _tables(spark, output, crosswalks):
    out = {name: spark.read.parquet(os.path.join(output, name)) for name in CDM_TABLES}
    out.update({name: spark.read.parquet(os.path.join(crosswalks, name)) for name in CROSSWALK})
    return out


def test_repeated_load_equals_fresh_load(spark, sf0001):
    base = tempfile.mkdtemp(prefix="build-")
    out_a, xw_a = os.path.join(base, "a", "research"), os.path.join(base, "a", "crosswalks")
    out_b, xw_b = os.path.join(base, "b", "research"), os.path.join(base, "b", "crosswalks")
    first = {r.table_name: r.row_count for r in load.build_cdm(spark, sf0001, out_a, xw_a, SECRET, "SITE1").collect()}
    again = {r.table_name: r.row_count for r in load.build_cdm(spark, sf0001, out_a, xw_a, SECRET, "SITE1").collect()}
    load.build_cdm(spark, sf0001, out_b, xw_b, SECRET, "SITE1")
    assert first == again and set(first) == set(CDM_TABLES) | set(CROSSWALK)
    a, b = _tables(spark, out_a, xw_a), _tables(spark, out_b, xw_b)
    for name in a:
        assert a[name].exceptAll(b[name]).count() == 0 and b[name].exceptAll(a[name]).count() == 0, name
        assert a[name].count() == first[name]
    for name in CDM_TABLES:
        assert "date_shift" not in a[name].columns and "pat_id" not in a[name].columns


def test_crosswalks_must_be_stored_apart(spark, sf0001):
    same = tempfile.mkdtemp(prefix="build-")
    with pytest.raises(ValueError, match="apart"):
        load.build_cdm(spark, sf0001, same, same, SECRET, "SITE1")


def test_command_line_build_requires_and_reads_a_secret_file(spark, sf0001):
    base = tempfile.mkdtemp(prefix="cli-")
    secret_file = os.path.join(base, "secret.txt")
    with open(secret_file, "w") as f:
        f.write(SECRET + "\n")
    args = ["build", "--source", sf0001, "--output", os.path.join(base, "research"),
            "--crosswalks", os.path.join(base, "crosswalks"), "--secret-file", secret_file, "--site-id", "SITE1"]
    assert cli.main(args) == 0
    assert sorted(os.listdir(os.path.join(base, "research"))) == sorted(CDM_TABLES)
    with pytest.raises(SystemExit):
        cli.main(args[:-4] + ["--site-id", "SITE1"])


def test_command_line_runs_one_job(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-run-"), "lab_units")
    assert cli.main(["run", "lab_units", "--source", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["reference_unit", "result_unit"]
    with pytest.raises(SystemExit):
        cli.main(["run", "no_such_job", "--source", sf0001, "--output", out])


def test_later_load_keeps_keys_of_known_patients(spark, sf0001):
    raw = load_raw(spark, sf0001)
    fewer = raw | {"patient": raw["patient"].where("crc32(pat_id) % 3 <> 0"), "visit": raw["visit"].where("pat_enc_csn_id % 3 <> 0")}
    first = load.CdmLoad(spark, sf0001, SECRET, "SITE1", raw=fewer)
    second = load.CdmLoad(spark, sf0001, SECRET, "SITE1", earlier_crosswalks=first.crosswalk_dir)
    for name, source, key in (("patient_crosswalk", "patient", "pat_id"), ("encounter_crosswalk", "visit", "pat_enc_csn_id"),
                              ("provider_crosswalk", "visit", "visit_provider_id")):
        before, after = getattr(first, name)(), getattr(second, name)()
        assert before.exceptAll(after).count() == 0, name
        assert after.count() == raw[source].select(key).distinct().count() == after.select(after.columns[1]).distinct().count()
    assert second.patient_crosswalk().count() > first.patient_crosswalk().count()
    with pytest.raises(ValueError, match="folder of their own"):
        load.CdmLoad(spark, sf0001, SECRET, "SITE1", crosswalk_dir="/x/keys", earlier_crosswalks="/x/keys/")


def test_load_stops_on_multi_mapped_encounter_type_before_writing(spark, sf0001):
    base = tempfile.mkdtemp(prefix="build-")
    twice = spark.createDataFrame([("1", "a", "AV"), ("1", "b", "IP")], "code string, name string, cdm_code string")
    with pytest.raises(MultiMappedCode, match="1 multi-mapped"):
        load.build_cdm(spark, sf0001, os.path.join(base, "out"), os.path.join(base, "keys"), SECRET, "SITE1",
                       external_maps={"enc_type": twice})
    assert not os.listdir(base)


def test_repeated_dictionary_rows_multiply_nothing(spark, sf0001):
    raw = load_raw(spark, sf0001)
    again = raw | {"code_map": raw["code_map"].unionByName(raw["code_map"].where("domain IN ('sex', 'race', 'tobacco_user', 'frequency')"))}
    once, twice = load.CdmLoad(spark, sf0001, SECRET, "SITE1"), load.CdmLoad(spark, sf0001, SECRET, "SITE1", raw=again)
    for name in ("demographic", "vital", "prescribing"):
        assert twice.table(name, numbered=False).count() == once.table(name, numbered=False).count() > 0
