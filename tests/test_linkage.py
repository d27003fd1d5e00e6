"""Patients registered twice: planted second registrations are found, strangers are left alone."""

import datetime as dt
import random

import pytest

from clinmorph.plans import linkage

FACTS = "pat_id string, born date, born_at string, died date, sex int, ethnicity int, races array<int>, codes array<string>"


def _people(rnd, number):
    """Invented patients with a birth date, a few of them with a time of birth or a death date."""
    out = []
    for i in range(number):
        born = dt.date(1930, 1, 1) + dt.timedelta(days=rnd.randrange(28_000))
        codes = sorted({f"{int(rnd.paretovariate(0.6)) % 900 + 100}.{rnd.randrange(4)}" for _ in range(rnd.randrange(1, 9))})
        out.append([f"p{i:05}", born, f"{rnd.randrange(24):02}:{rnd.randrange(1, 60):02}" if rnd.random() < 0.4 else None,
                    born + dt.timedelta(days=20_000 + rnd.randrange(9_000)) if rnd.random() < 0.05 else None,
                    rnd.choice([1, 2]), rnd.choice([1, 1, 1, 2]), [rnd.choice([1, 1, 1, 2, 3])], codes])
    return out


def _registered_again(rnd, person, name):
    """A second registration: facts are missing or mistyped, and half of the diagnoses are others."""
    copy = [name, *person[1:]]
    if rnd.random() < 0.15:
        copy[1] = copy[1].replace(day=rnd.randrange(1, 29))
    for fact in (4, 5, 6):
        if rnd.random() < 0.1:
            copy[fact] = None
    copy[7] = sorted(set(rnd.sample(person[7], (len(person[7]) + 1) // 2)) | {f"{rnd.randrange(100, 999)}.9"})
    return copy


def test_second_registrations_are_found_and_strangers_are_not(spark):
    rnd = random.Random(5)
    people = _people(rnd, 3000)
    known = [p for p in people if p[2] or len(p[7]) >= 4]
    twice = {p[0]: _registered_again(rnd, p, f"q{p[0][1:]}") for p in rnd.sample(known, 200)}
    facts = spark.createDataFrame([tuple(p) for p in people + list(twice.values())], FACTS)
    rows = linkage.duplicate_patients(facts).collect()
    found, planted = {(r.pat_id_a, r.pat_id_b) for r in rows}, {(a, b[0]) for a, b in twice.items()}
    assert len(found) == len(rows) and all(r.probability >= 0.9 for r in rows)
    assert len(found & planted) >= 0.8 * len(planted)
    assert len(found - planted) <= 0.1 * len(found)
    again = linkage.duplicate_patients(facts.repartition(7)).collect()
    assert {(r.pat_id_a, r.pat_id_b) for r in again} == found


def test_strangers_alone_give_no_pairs(spark):
    facts = spark.createDataFrame([tuple(p) for p in _people(random.Random(8), 2000)], FACTS)
    assert linkage.duplicate_patients(facts).count() <= 1
    assert linkage.duplicate_patients(facts.limit(0)).collect() == []
    assert linkage.duplicate_patients(facts.limit(1)).collect() == []


def test_crowded_birth_dates_are_divided_and_nobody_gets_lost(spark):
    day = dt.date(1900, 1, 1)
    same = [(f"a{i:04}", day, None, None, i % 2, 1, [1], None) for i in range(1000)]
    told_apart = [(f"b{i:04}", day, None, None, 1, 1, [1], [f"c{i // 2}"]) for i in range(1000)]
    facts = spark.createDataFrame(same + told_apart + [("none", None, None, None, 1, 1, [1], None)], FACTS)
    pairs = {(r.a, r.b) for r in linkage._candidate_pairs(facts).collect()}
    assert len(pairs) < 2000 * linkage.LARGEST_BLOCK
    assert {(f"b{i:04}", f"b{i + 1:04}") for i in range(0, 1000, 2)} <= pairs
    assert {p for pair in pairs for p in pair} == {r[0] for r in same + told_apart}


def test_facts_join_histories_and_leave_out_retired_patients(spark):
    born = dt.datetime(1950, 3, 4, 5, 6)
    raw = {
        "patient": spark.createDataFrame([("a", born, None, 1, 2), ("b", dt.datetime(1950, 3, 4), born, None, None),
                                          ("gone", born, None, 1, 2), (None, born, None, 1, 1)],
                                         "pat_id string, birth_date timestamp_ntz, death_date timestamp_ntz, sex_c int, ethnic_group_c int"),
        "patient_race": spark.createDataFrame([("a", 3), ("a", 1), ("a", 3), ("b", None)], "pat_id string, patient_race_c int"),
        "visit": spark.createDataFrame([(1, "a"), (2, None)], "pat_enc_csn_id long, pat_id string"),
        "visit_dx": spark.createDataFrame([(1, "v10.1 "), (1, None), (2, "250.0")], "pat_enc_csn_id long, icd9_code string"),
        "problem": spark.createDataFrame([("a", "V10.1"), ("b", "401.9")], "pat_id string, icd9_code string"),
    }
    merges = spark.createDataFrame([("gone", "a"), (None, "b")], "retired_pat_id string, surviving_pat_id string")
    got = {tuple(r) for r in linkage.patient_facts(raw, merges).selectExpr(
        "pat_id", "born_at", "died IS NOT NULL", "sex", "array_join(races, ' ')", "array_join(codes, ' ')").collect()}
    assert got == {("a", "05:06", False, 1, "1 3", "V10.1"), ("b", None, True, None, None, "401.9")}


def test_unknown_facts_say_nothing():
    chances = {fact: dict(zip(names, (0.01, 0.99) if len(names) == 2 else (0.001, 0.009, 0.99)))
               for fact, names in linkage.OUTCOMES.items()}
    unknown = {fact: linkage.UNKNOWN for fact in linkage.OUTCOMES}
    equal = {fact: "same" for fact in linkage.OUTCOMES}
    low, high = linkage.match_probabilities([(unknown, 1000), (equal, 10)], chances, 1e6)
    assert high > 0.99 and low == pytest.approx(1e-5, rel=0.2)


def test_patients_of_one_block_are_paired_once_and_bring_their_facts(spark, monkeypatch):
    """Facts travel with the patients to their blocks; a pair that shares several blocks comes from one of them."""
    monkeypatch.setattr(linkage, "LARGEST_BLOCK", 3)
    born = dt.date(1980, 2, 3)
    facts = spark.createDataFrame([(f"p{n}", born if n < 3 else dt.date(1990, 4, 5), None, None, n if n < 3 else 1, 1, [1], ["A"]) for n in range(8)],
                                  "pat_id string, born date, born_at string, died date, sex int, ethnicity int, races array<int>, codes array<string>")
    pairs = linkage._candidate_pairs(facts).collect()
    alike = [("p3", f"p{n}") for n in range(4, 8)]
    assert sorted((r.a, r.b) for r in pairs) == [("p0", "p1"), ("p0", "p2"), ("p1", "p2")] + alike
    assert all(r.of_a.born == r.of_b.born for r in pairs)
