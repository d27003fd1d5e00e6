"""Release checks, new patient IDs, merged patients and matched controls on small rows."""

import datetime as dt
import os
import random
import re
import tempfile
from collections import Counter

import pytest

from clinmorph.plans import analytics, identity, quality, release
from clinmorph.sources.schemas import CDM, CROSSWALK


def test_profile_counts_codes_and_lists_empty_tables(spark):
    some = spark.createDataFrame([("NI", 0.0, None), ("NI", -0.0, None), ("un", 1.5, None), (None, None, None)],
                                 "a string, b double, c date")
    got = {tuple(r) for r in release.research_table_profile({"t": some, "e": some.select("a").limit(0)}).collect()}
    assert got == {("t", "a", 4, 1, 2, 0, 0, 2), ("t", "b", 4, 1, 0, 0, 0, 2), ("t", "c", 4, 4, 0, 0, 0, 0),
                   ("e", "a", 0, 0, 0, 0, 0, 0)}


def test_profile_counts_ids_and_dates_as_numbers(spark):
    rows = spark.createDataFrame([(7, dt.date(1950, 1, 1), True), (7, dt.date(1969, 12, 31), None), (None, None, False)],
                                 "patid long, born date, known boolean")
    found = release.research_table_profile({"t": rows})
    assert {tuple(r) for r in found.collect()} == {
        ("t", "patid", 3, 1, 0, 0, 0, 1), ("t", "born", 3, 1, 0, 0, 0, 2), ("t", "known", 3, 1, 0, 0, 0, 2)}
    plan = found._jdf.queryExecution().analyzed().toString()
    assert not re.search(r"cast\((patid|born)#\w+ as string\)", plan)


def test_disclosure_groups_compare_sets_and_nulls(spark):
    born = [dt.datetime(1950, 1, 1), dt.datetime(1950, 9, 9), dt.datetime(1950, 5, 5), None, None, dt.datetime(1950, 1, 1)]
    patient = spark.createDataFrame([(f"p{i}", b, None) for i, b in enumerate(born)],
                                    "pat_id string, birth_date timestamp_ntz, death_date timestamp_ntz")
    races = {0: ["05", "02"], 1: ["02", "05", "05"], 2: ["05"], 3: [None], 4: [None]}
    demographic = spark.createDataFrame([(i, "F", None, r) for i, rs in races.items() for r in rs],
                                        "patid long, sex string, hispanic string, race string")
    keys = spark.createDataFrame([(f"p{i}", i, -1) for i in range(6)], CROSSWALK["patient_crosswalk"])
    sizes = {r.pat_id: r.group_size for r in release.disclosure_risk(patient, demographic, keys).collect()}
    assert sizes == {"p0": 2, "p1": 2, "p2": 1, "p3": 2, "p4": 2}


def test_rotation_changes_patient_ids_only_and_repeats(spark):
    keys = spark.createDataFrame([(f"p{i}", 1_000_000 + i, -i - 1) for i in range(20)], CROSSWALK["patient_crosswalk"])
    facts = spark.createDataFrame([(1_000_000 + i % 7, f"v{i}") for i in range(30)] + [(None, "lost")], "patid long, v string")

    def rotate(secret):
        base = tempfile.mkdtemp(prefix="rotation-")
        report = release.rotate_patient_ids({"facts": facts}, {"patient_crosswalk": keys}, secret, f"{base}/research", f"{base}/keys")
        return report, spark.read.parquet(f"{base}/research/facts"), spark.read.parquet(f"{base}/keys/patient_crosswalk")

    report, table, new_keys = rotate("made-up secret")
    back = {r.new_patid: r.old_patid for r in report.collect()}
    assert len(back) == 20 and all(999_999 <= n < 9_999_999_999 for n in back)
    assert Counter((back.get(r.patid), r.v) for r in table.collect()) == Counter(map(tuple, facts.collect()))
    assert {(r.patid_ide, back[r.patid], r.date_shift) for r in new_keys.collect()} == set(map(tuple, keys.collect()))
    assert sum(r.research_rows for r in report.collect()) == 30
    assert set(rotate("made-up secret")[0].collect()) == set(report.collect())
    assert set(rotate("another one")[0].collect()) != set(report.collect())
    with pytest.raises(ValueError, match="new secret"):
        rotate("")


def test_merges_are_followed_over_long_chains_and_circles(spark):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(300)]
    merges = chain + [("a", "b"), ("b", "a"), ("into", "a"), ("dead", "end"), ("self", "self"), ("alive", "c300"), ("x", "alive")]
    random.Random(3).shuffle(merges)
    merge = spark.createDataFrame(merges, "retired_pat_id string, surviving_pat_id string")
    patient = spark.createDataFrame([("c300",), ("alive",)], "pat_id string")
    current = identity.current_patients(merge, patient)
    found = {r.pat_id: (r.current_pat_id, r.merges) for r in current.collect()}
    assert found == {f"c{i}": ("c300", 300 - i) for i in range(300)} | {"x": ("alive", 1)}
    rows = spark.createDataFrame([("c0", 1), ("alive", 2), (None, 3), ("a", 4), ("c0", 5)], "pat_id string, n int")
    raw = {"patient": patient, "patient_race": rows, "visit": rows.where("n > 3"), "problem": rows.limit(0)}
    report = {tuple(r) for r in identity.merged_patient_report(raw, current).collect()}
    assert report == {("c0", "c300", 300, 2, 1, 0), ("a", None, None, 1, 1, 0)}
    copies = identity.reattached_tables(raw, current, tempfile.mkdtemp(prefix="merged-"))
    assert {tuple(r) for r in copies["patient_race"].collect()} == {("c300", 1), ("alive", 2), (None, 3), ("a", 4), ("c300", 5)}


@pytest.mark.parametrize("cases, candidates", [(3, 40), (7, 10), (5, 0), (4, 3), (4, 16)])
def test_controls_are_shared_out_evenly(spark, cases, candidates):
    born = dt.date(1960, 2, 2)
    people = [(i, "F", born) for i in range(cases + candidates)] + [(900, "F", None), (901, "M", born), (902, "F", dt.date(1961, 1, 1))]
    demographic = spark.createDataFrame(people, "patid long, sex string, birth_date date")
    cohort = spark.createDataFrame([(i, dt.date(2020, 1, 1)) for i in range(cases)], "patid long, first_dx_date date")
    encounter = demographic.select("patid")
    rows = analytics.matched_controls(cohort, demographic, encounter).collect()
    shares = Counter(r.case_patid for r in rows)
    assert len({r.control_patid for r in rows}) == len(rows) == min(candidates, 4 * cases)
    assert all(cases <= r.control_patid < cases + candidates for r in rows)
    assert max(shares.values(), default=0) - min((shares[c] for c in range(cases)), default=0) <= 1
    again = analytics.matched_controls(cohort.repartition(5), demographic.repartition(7), encounter).collect()
    assert set(again) == set(rows)


def test_drift_counts_copies_and_keeps_differing_rows(spark):
    fields = CDM["lab_result"].fieldNames()

    def table(codes):
        rows = [tuple(i if f == "lab_result_cm_id" else code if f == "lab_loinc" else None for f in fields)
                for i, code in enumerate(codes)]
        return spark.createDataFrame(rows, CDM["lab_result"])

    place = tempfile.mkdtemp(prefix="drift-")
    report = quality.lab_result_drift(table(["a", "a", "a", None, "s"]), table(["b", "a", None]), place)
    assert {tuple(r) for r in report.collect()} == {("a", 1, 0, 2), ("b", 0, 1, 0), (None, 1, 0, 0), ("s", 0, 0, 1)}
    kept = spark.read.parquet(os.path.join(place, "differences")).select("side", "lab_loinc", "copies").collect()
    assert {tuple(r) for r in kept} == {("stream", "a", 2), ("batch", "b", 1), ("stream", "s", 1)}


def test_released_groups_are_large_and_cannot_be_cut(spark):
    rnd = random.Random(12)
    rows, people = [], {}
    for i in range(400):
        born = None if i % 29 == 0 else dt.date(rnd.choice([1930, 1950, 1951, 1952, 1990]) + rnd.randrange(3), 5, 5)
        races = sorted({rnd.choice(["05", "05", "05", "02", "03", "NI"]) for _ in range(rnd.choice([1, 1, 1, 2]))})
        sex, hispanic = rnd.choice("FFMM") if i % 40 else None, rnd.choice("NNNNY")
        people[i] = (born.year if born else -1, sex or "", hispanic, "+".join(races))
        rows += [(i, born, sex, hispanic, r) for r in races * rnd.choice([1, 2])]
    table = spark.createDataFrame(rows, "patid long, birth_date date, sex string, hispanic string, race string")
    got = release.demographic_release(table).collect()
    assert sorted(r.patid for r in got) == sorted(people)
    groups = {}
    for r in got:
        groups.setdefault((r.birth_year_from, r.birth_year_to, tuple(r.sexes), tuple(r.hispanics), tuple(r.races)), []).append(people[r.patid])
    assert len(groups) > 12
    for values, members in groups.items():
        years = sorted(m[0] for m in members)
        assert len(members) >= 11 and (values[0] or -1, values[1] or -1) == (years[0], years[-1])
        assert values[2:] == tuple(tuple(sorted({m[k] for m in members})) for k in (1, 2, 3))
        sides = [sum(y <= cut for y in years) for cut in set(years)]
        sides += [n for k in (1, 2, 3) for n in Counter(m[k] for m in members).values()]
        assert all(min(n, len(members) - n) < 11 for n in sides)
    again = release.demographic_release(table.repartition(7)).collect()
    assert sorted(again, key=lambda r: r.patid) == sorted(got, key=lambda r: r.patid)
    assert release.demographic_release(table.where("patid < 10")).collect() == []


def _allowed(counts, least):
    """Shown and withheld keys of one group, counted out one by one."""
    order = sorted(counts, key=lambda k: (counts[k], k is not None, k or 0))
    held = [k for k in order if counts[k] < least]
    for k in order:
        if held and k not in held and (len(held) < 2 or sum(counts[h] for h in held) < least):
            held.append(k)
    return set(counts) - set(held)


def test_published_counts_cannot_be_worked_out(spark):
    rnd = random.Random(21)
    people = [(i, rnd.choice(["F", "F", "M", "M", "UN"]) if i % 9 else None,
               dt.date(rnd.choice([1931, 1940, 1949, 1950, 1960, 1975]), 1, 1) if i % 31 else None) for i in range(900)]
    demographic = spark.createDataFrame(people + people[:50], "patid long, sex string, birth_date date")
    held = [(rnd.randrange(950), rnd.choice(["250.1", " 250", "v10.2", "V10", "401.9", "401", "401", "12", None]) if i % 50 else f"E{i // 50 % 7}5.1")
            for i in range(1500)]
    got = {tuple(r) for r in release.diagnosis_counts_release(spark.createDataFrame(held, "patid long, dx string"), demographic).collect()}
    facts = {i: (sex, born and born.year // 10 * 10) for i, sex, born in people}
    members = {}
    for i, dx in held:
        category = (dx or "").strip().upper()[:3]
        if len(category) == 3 and i in facts:
            members.setdefault(category, set()).add(i)
    expected = set()
    for category, ids in members.items():
        if len(ids) < 11:
            continue
        expected.add((1, category, None, None, len(ids)))
        sexes = Counter(facts[i][0] for i in ids)
        for sex in _allowed(sexes, 11):
            expected.add((2, category, sex, None, sexes[sex]))
            decades = Counter(facts[i][1] for i in ids if facts[i][0] == sex)
            expected |= {(3, category, sex, d, decades[d]) for d in _allowed(decades, 11)}
    assert got == expected and {r[0] for r in got} == {1, 2, 3} and len(members) > len([r for r in got if r[0] == 1])


def test_study_copy_leads_back_to_the_cohort_only_with_its_mapping(spark):
    tables = {
        "encounter": spark.createDataFrame([(100 + i, i % 5, 7 + i % 2) for i in range(20)], "encounterid long, patid long, providerid long"),
        "diagnosis": spark.createDataFrame([(5000 + i, i % 5, 100 + i % 20, None, "x") for i in range(40)],
                                           "diagnosisid long, patid long, encounterid long, providerid long, dx string"),
        "death": spark.createDataFrame([(4, "L")], "patid long, death_source string"),
    }
    cohort = spark.createDataFrame([(1,), (3,), (3,), (77,)], "patid long")

    def extract(secret):
        base = tempfile.mkdtemp(prefix="study-")
        report = release.study_extract(tables, cohort, secret, f"{base}/extract", f"{base}/mapping").collect()
        return {tuple(r) for r in report}, {n: spark.read.parquet(f"{base}/extract/{n}") for n in tables}, f"{base}/mapping"

    report, copies, mapping = extract("made-up study")
    assert report == {("encounter", 8, 2), ("diagnosis", 16, 2), ("death", 0, 0)}
    back = {c: {r[f"study_{c}"]: r[c] for r in spark.read.parquet(f"{mapping}/{c}").collect()} for c in release.LINKING_IDS}
    back["diagnosisid"] = {r.study_diagnosisid: r.diagnosisid for r in spark.read.parquet(f"{mapping}/diagnosis").collect()}
    for name, rows in tables.items():
        assert copies[name].columns == rows.columns
        old = Counter(tuple(back[c].get(v) if c in back else v for c, v in r.asDict().items()) for r in copies[name].collect())
        assert old == Counter(map(tuple, rows.where("patid IN (1, 3)").collect()))
    numbers = {r.diagnosisid for r in copies["diagnosis"].collect()}
    assert numbers == set(range(1, 17)) and [back["diagnosisid"][n] for n in range(1, 17)] != sorted(back["diagnosisid"].values())
    again, other = extract("made-up study")[1], extract("another study")[1]
    assert set(again["encounter"].collect()) == set(copies["encounter"].collect())
    assert not {r.patid for r in other["encounter"].collect()} & {r.patid for r in copies["encounter"].collect()}
    with pytest.raises(ValueError, match="study secret"):
        extract("")
