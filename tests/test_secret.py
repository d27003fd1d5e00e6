"""Jobs that build research keys refuse to run without a secret."""

import pytest

from clinmorph.plans import runs


def test_no_secret_no_keys(spark, sf0001, monkeypatch):
    monkeypatch.delenv("CLINMORPH_SECRET", raising=False)
    before = spark.conf.get("spark.clinmorph.secret")
    spark.conf.unset("spark.clinmorph.secret")
    try:
        for job in (runs.patient_crosswalk, runs.enrollment, runs.build_cdm):
            with pytest.raises(ValueError, match="secret"):
                job(spark, sf0001)
        monkeypatch.setenv("CLINMORPH_SECRET", "another secret made up for the test")
        assert runs.patient_crosswalk(spark, sf0001).count() > 0
    finally:
        spark.conf.set("spark.clinmorph.secret", before)
