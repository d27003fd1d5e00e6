"""The whole research load, and the shared state of one load run.

``CdmLoad`` reads the raw extract once, snapshots the code map, and writes
each crosswalk and the encounter hub the first time a job needs it. Later
jobs read the stored copies, so numbering (which reads its input twice) never
recomputes the joins behind it, and a lost executor recomputes from stored
files rather than from the whole lineage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmorph.plans import cdm, crosswalks, incremental
from clinmorph.plans.codemaps import CodeMaps, require_single_valued
from clinmorph.plans.identity import current_patients, reattached_tables
from clinmorph.plans.quality import load_sources
from clinmorph.sources.raw import load_raw
from clinmorph.sources.schemas import CDM_TABLES, CROSSWALK
from clinmorph.sources.sinks import materialize_table, new_work_dir, write_table


class CdmLoad:
    """One load run over one raw extract.

    ``secret`` keys every pseudonym and date offset; ``site_id`` fills
    ``facilityid``. Crosswalks go to ``crosswalk_dir``; intermediate tables
    to ``work_dir`` (by default a new folder under the session's checkpoint
    folder). ``external_maps`` replaces code map domains with mapping tables
    kept elsewhere. ``earlier_crosswalks`` is the crosswalk folder of an
    earlier load: its rows are kept as they are and only new patients, visits
    and providers get keys, so research IDs and date offsets stay the same
    from load to load. Patients in ``withdrawn(pat_id)`` get no keys, nor do
    their visits, so none of their rows is loaded.
    """

    def __init__(self, spark: SparkSession, source_dir: str, secret: str, site_id: str,
                 crosswalk_dir: str | None = None, work_dir: str | None = None,
                 raw: dict[str, DataFrame] | None = None, external_maps: dict[str, DataFrame] | None = None,
                 earlier_crosswalks: str | None = None, withdrawn: DataFrame | None = None):
        if not secret:
            raise ValueError("a secret is required")
        self.spark = spark
        self.source_dir = source_dir
        self.secret = secret
        self.site_id = site_id
        self.work_dir = work_dir or new_work_dir(spark, "load")
        self.crosswalk_dir = crosswalk_dir or os.path.join(self.work_dir, "crosswalks")
        self.research_dir = os.path.join(self.work_dir, "research")
        self.earlier_crosswalks = earlier_crosswalks
        if earlier_crosswalks and os.path.normpath(earlier_crosswalks) == os.path.normpath(self.crosswalk_dir):
            raise ValueError("extended crosswalks need a folder of their own")
        self.raw = raw if raw is not None else load_raw(spark, source_dir)
        self.external_maps = external_maps or {}
        self.withdrawn = withdrawn
        self._stored: dict[str, DataFrame] = {}
        self._maps: CodeMaps | None = None

    # -- shared, stored intermediates -----------------------------------------------

    def _store(self, name: str, build, folder: str | None = None) -> DataFrame:
        if name not in self._stored:
            self._stored[name] = materialize_table(build(), os.path.join(folder or self.work_dir, name))
        return self._stored[name]

    @property
    def maps(self) -> CodeMaps:
        if self._maps is None:
            self._maps = CodeMaps.snapshot(self.raw["code_map"], os.path.join(self.work_dir, "code_map"),
                                           self.external_maps)
        return self._maps

    def _crosswalk(self, name: str, source: DataFrame, new, extend) -> DataFrame:
        def build() -> DataFrame:
            if not self.earlier_crosswalks:
                return new(source, self.secret)
            earlier = self.spark.read.parquet(os.path.join(self.earlier_crosswalks, name))
            return earlier.unionByName(extend(earlier, source, self.secret))

        return self._store(name, build, self.crosswalk_dir)

    def _consenting(self, table: str) -> DataFrame:
        rows = self.raw[table]
        return rows if self.withdrawn is None else rows.join(self.withdrawn, "pat_id", "left_anti")

    def patient_crosswalk(self) -> DataFrame:
        return self._crosswalk("patient_crosswalk", self._consenting("patient"), crosswalks.patient_crosswalk,
                               incremental.extend_patient_crosswalk)

    def encounter_crosswalk(self) -> DataFrame:
        return self._crosswalk("encounter_crosswalk", self._consenting("visit"), crosswalks.encounter_crosswalk,
                               incremental.extend_encounter_crosswalk)

    def provider_crosswalk(self) -> DataFrame:
        return self._crosswalk("provider_crosswalk", self.raw["visit"], crosswalks.provider_crosswalk,
                               incremental.extend_provider_crosswalk)

    def encounter_with_keys(self) -> DataFrame:
        """Encounters with their source visit key and offset, stored once; holds source keys."""
        return self._store("encounter_with_keys", lambda: cdm.encounter_with_keys(
            self.raw["visit"], self.maps, self.patient_crosswalk(), self.encounter_crosswalk(),
            self.provider_crosswalk(), self.site_id))

    def encounter(self) -> DataFrame:
        return cdm.research_encounter(self.encounter_with_keys())

    def hub(self) -> DataFrame:
        return cdm.encounter_hub(self.encounter_with_keys())

    # -- research tables ------------------------------------------------------------

    def table(self, name: str, numbered: bool = True) -> DataFrame:
        """A research table as a lazy DataFrame (``encounter`` is the stored copy).

        ``numbered=False`` leaves generated fact IDs NULL, for analyses that
        do not use them.
        """
        r, n = self.raw, numbered
        if name == "encounter":
            return self.encounter()
        if name == "demographic":
            return cdm.demographic(r["patient"], r["patient_race"], self.maps, self.patient_crosswalk())
        if name == "enrollment":
            return cdm.enrollment(self.encounter())
        if name == "diagnosis":
            return cdm.diagnosis(r["visit_dx"], self.hub(), self.secret, n)
        if name == "vital":
            return cdm.vital(self.encounter_with_keys(), r["social_history"], self.maps, self.secret, n)
        if name == "death":
            return cdm.death(r["patient"], self.patient_crosswalk())
        if name == "procedures":
            return cdm.procedures(self.procedures_facility(), self.procedures_professional(), self.secret, n)
        if name == "prescribing":
            return cdm.prescribing(r["med_order"], r["med_order_link"], self.maps, self.hub(), self.secret, n)
        if name == "lab_result":
            return cdm.lab_result(r["lab_component"], r["lab_order"], self.maps, self.hub(), self.secret, n)
        if name == "condition":
            return cdm.condition(r["problem"], self.patient_crosswalk(), self.encounter_crosswalk(), self.secret,
                                 n)
        raise KeyError(name)

    def stored_table(self, name: str) -> DataFrame:
        """A research table written once to the run's research folder and read back."""
        return self._store(name, lambda: self.table(name), self.research_dir)

    def rows(self, name: str) -> DataFrame:
        """A research table for analyses that do not use generated IDs: the stored
        table when this run has written it, else the rows without numbering."""
        if name in self._stored:
            return self._stored[name]
        return self.table(name, numbered=False)

    def numbered_rows(self, name: str) -> DataFrame:
        """A research table with its generated IDs, for a job that reads it once: the stored
        table when this run has written it, else the rows as they are computed."""
        return self._stored[name] if name in self._stored else self.table(name)

    def stored_rows(self, name: str) -> DataFrame:
        """Like ``rows``, but written once when not stored yet, for repeated use."""
        if name in self._stored:
            return self._stored[name]
        return self._store(f"rows_{name}", lambda: self.table(name, numbered=False))

    def charge_slip_conflicts(self) -> DataFrame:
        return self._store("charge_slip_conflicts", lambda: cdm.charge_slip_conflicts(self.raw["charge_txn"]))

    def procedures_facility(self) -> DataFrame:
        return cdm.procedures_facility(self.raw["charge_txn"], self.hub(), self.charge_slip_conflicts())

    def procedures_professional(self) -> DataFrame:
        return cdm.procedures_professional(self.raw["charge_txn"], self.hub())


def build_cdm(spark: SparkSession, source_dir: str, output_dir: str, crosswalk_dir: str, secret: str,
              site_id: str, work_dir: str | None = None, external_maps: dict[str, DataFrame] | None = None,
              earlier_crosswalks: str | None = None, patient_merge: DataFrame | None = None) -> DataFrame:
    """Whole load: crosswalks and all ten research tables, replacing any earlier output set.

    The raw tables are staged with their declared types, and the code maps
    validated, before any result is written. Every step is
    deterministic given the inputs and the secret and each table is written
    with overwrite, so a run stopped part way and started again ends with the
    same tables, and repeating a finished run changes nothing. See ``CdmLoad``
    for ``external_maps`` and ``earlier_crosswalks``. With ``patient_merge``, rows
    filed under merged patient identifiers load for the surviving patient. Returns
    ``(table_name, row_count)`` for every written table.
    """
    if os.path.abspath(output_dir) == os.path.abspath(crosswalk_dir):
        raise ValueError("crosswalks must be stored apart from the research tables")
    work_dir = work_dir or new_work_dir(spark, "load")
    staging = os.path.join(work_dir, "staging")
    load_sources(spark, source_dir, staging)
    raw = load_raw(spark, staging)
    if patient_merge is not None:
        raw |= reattached_tables(raw, current_patients(patient_merge, raw["patient"]), os.path.join(work_dir, "reattached"))
    load = CdmLoad(spark, staging, secret, site_id, crosswalk_dir=crosswalk_dir, work_dir=work_dir, raw=raw,
                   external_maps=external_maps, earlier_crosswalks=earlier_crosswalks)
    require_single_valued(load.maps.table, ("enc_type",))
    counts: list[tuple[str, int]] = []
    for name in CROSSWALK:
        df = getattr(load, name)()
        counts.append((name, df.count()))
    for name in CDM_TABLES:
        location = os.path.join(output_dir, name)
        write_table(load.table(name), location)
        counts.append((name, spark.read.parquet(location).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
