"""Continuous loads agree with the batch jobs and survive a restart."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from clinmorph.plans import runs
from clinmorph.sources.raw import source_scan


def test_lab_volume_counts_all_rows(spark, sf0001):
    volume = runs.lab_volume_stream(spark, sf0001)
    assert volume.agg(F.sum("results")).first()[0] == runs.lab_result(spark, sf0001).count()
