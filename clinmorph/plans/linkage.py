"""Finding patients who are probably registered twice.

Two registrations of one person agree on most facts, but not on all: a birth
date is mistyped, a race was never asked. How much each agreement says is
learned from the data. What strangers agree on is measured on random pairs;
what two registrations of one person agree on is estimated, together with the
number of such pairs, by expectation maximisation.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinmorph.functions.expressions import hhmm
from clinmorph.sources.sinks import materialize_table, new_work_dir

#: Facts that are compared, each with its outcomes when both sides have it.
OUTCOMES = {
    "birth": ("same", "close", "different"),
    "birth_time": ("same", "different"),
    "death": ("same", "different"),
    "sex": ("same", "different"),
    "ethnicity": ("same", "different"),
    "race": ("same", "different"),
    "diagnoses": ("same", "close", "different"),
}
UNKNOWN = "unknown"
#: First guess of how often two registrations of one person have each outcome, and
#: the number of pairs that this guess weighs as much as.
FIRST_GUESS = {2: (0.95, 0.05), 3: (0.85, 0.1, 0.05)}
GUESS_WEIGHT = 20
#: Parts of the birth date that two patients must share to be compared. Whole dates are
#: tried twice, as crowded blocks are divided differently each time.
BLOCKS = (("year", "month", "day"), ("year", "month", "day"), ("year", "month"), ("year", "day"), ("month", "day"))
#: Blocks with more patients are divided by further facts.
LARGEST_BLOCK = 64


def patient_facts(raw: Mapping[str, DataFrame], patient_merge: DataFrame) -> DataFrame:
    """One row per registered patient with the facts that can tell two people apart.

    Patients whom a merge has already retired are left out. A birth time of
    midnight counts as unknown.
    """
    retired = patient_merge.select(F.col("retired_pat_id").alias("pat_id"))
    people = raw["patient"].where("pat_id IS NOT NULL").join(retired, "pat_id", "left_anti").groupBy("pat_id").agg(
        F.min("birth_date").alias("birth_date"), F.to_date(F.min("death_date")).alias("died"),
        F.min("sex_c").alias("sex"), F.min("ethnic_group_c").alias("ethnicity"))
    races = raw["patient_race"].where("patient_race_c IS NOT NULL").groupBy("pat_id").agg(
        F.sort_array(F.collect_set("patient_race_c")).alias("races"))
    seen = raw["visit_dx"].join(raw["visit"].select("pat_enc_csn_id", "pat_id"), "pat_enc_csn_id")
    codes = seen.select("pat_id", "icd9_code").unionByName(raw["problem"].select("pat_id", "icd9_code")).select(
        "pat_id", F.upper(F.trim("icd9_code")).alias("code")).where("code IS NOT NULL").distinct()
    histories = codes.groupBy("pat_id").agg(F.collect_list("code").alias("codes"))
    return people.join(races, "pat_id", "left").join(histories, "pat_id", "left").select(
        "pat_id", F.to_date("birth_date").alias("born"), F.nullif(hhmm("birth_date"), F.lit("00:00")).alias("born_at"),
        "died", "sex", "ethnicity", "races", "codes")


def _blocks(facts: DataFrame) -> DataFrame:
    """``(pat_id, kind, block, first)``: where each patient is compared, once per kind of block.

    A block with more than ``LARGEST_BLOCK`` patients is divided by sex, then by
    ethnicity and race, then by a diagnosis picked by hash, which two similar
    histories are likely to share. Patients whom nothing divides are each
    compared with the ``first`` of them, which is NULL in all other blocks.
    """
    keys = []
    for number, parts in enumerate(BLOCKS):
        picked = F.array_min(F.transform("codes", lambda code: F.xxhash64(code, F.lit(number))))
        facts_used = [getattr(F, part)("born") for part in parts]
        for level, more in enumerate(([], ["sex"], ["ethnicity", "races"], [picked])):
            facts_used = facts_used + more
            keys.append(F.struct(F.lit(number).alias("kind"), F.lit(level).alias("level"),
                                 F.xxhash64(F.lit(number), F.lit(level), *facts_used).alias("block")))
    keys = facts.where("born IS NOT NULL").select("pat_id", F.inline(F.array(*keys)))
    crowded = keys.groupBy("block").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LARGEST_BLOCK)
    place = F.struct("level", "block")
    chosen = keys.join(crowded, "block", "left").groupBy("pat_id", "kind").agg(
        F.min(F.when(F.col("n").isNull(), place)).alias("free"), F.max(place).alias("last"))
    alike = chosen.where("free IS NULL").select("pat_id", "kind", "last.block")
    first = alike.groupBy("block").agg(F.min("pat_id").alias("first"))
    return chosen.where("free IS NOT NULL").select("pat_id", "kind", "free.block", F.lit(None).cast("string").alias("first")).unionByName(
        alike.join(first, "block"))


def _candidate_pairs(facts: DataFrame) -> DataFrame:
    """Pairs of patients who share parts of the birth date, as ``(a, b, of_a, of_b)`` with the facts of
    both; at most ``LARGEST_BLOCK`` partners per patient and kind of block.

    Patients bring their facts to their blocks, so that facts are shuffled per
    patient and not per pair. They also know all their blocks, so that a pair
    is taken from the first block only that it shares.
    """
    places = _blocks(facts).groupBy("pat_id").agg(F.sort_array(F.collect_list(F.struct("kind", "block", "first"))).alias("places"))
    people = facts.join(places, "pat_id").select("pat_id", F.struct(*facts.columns[1:]).alias("of"), "places")
    people = materialize_table(people, os.path.join(new_work_dir(facts.sparkSession, "linkage"), "people"))
    members = people.select("pat_id", "of", "places", F.inline("places"))

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("kind", "block", "first", F.col("pat_id").alias(name), F.col("of").alias(f"of_{name}"), F.col("places").alias(f"places_{name}"))

    free, alike = members.where("first IS NULL"), members.where("first IS NOT NULL")
    pairs = side(free, "a").drop("first").join(side(free, "b").drop("first", "kind"), "block").unionByName(
        side(alike.where("pat_id = first"), "a").drop("first").join(side(alike, "b").drop("first", "kind"), "block"))
    # Places of two patients are equal where both are in one block, of which ``a`` must be the first if it has one.
    shared = F.filter(F.array_intersect("places_a", "places_b"), lambda p: p["first"].isNull() | (p["first"] == F.col("a")))
    return pairs.where("a < b").where(F.array_min(F.transform(shared, lambda p: p["kind"])) == F.col("kind")).select("a", "b", "of_a", "of_b")


def _outcome(fact: str, same: Column, close: Column | None = None) -> Column:
    """The outcome of a comparison, which is NULL when either side lacks the fact."""
    found = F.when(same.isNull(), UNKNOWN).when(same, "same")
    return (found if close is None else found.when(close, "close")).otherwise("different").alias(fact)


def _with_facts(pairs: DataFrame, facts: DataFrame) -> DataFrame:
    """``pairs(a, b)`` with the facts of both sides."""
    def side(name: str) -> DataFrame:
        return facts.select(F.col("pat_id").alias(name), F.struct(*facts.columns[1:]).alias(f"of_{name}"))

    return pairs.join(side("a"), "a").join(side("b"), "b")


def _compared(both: DataFrame) -> DataFrame:
    """Pairs ``(a, b, of_a, of_b)`` with the outcome of each comparison."""
    a, b = F.col("of_a"), F.col("of_b")
    parts = [getattr(F, part) for part in ("year", "month", "day")]
    equal_parts = reduce(Column.__add__, [(part(a.born) == part(b.born)).cast("int") for part in parts])
    swapped = (F.year(a.born) == F.year(b.born)) & (F.month(a.born) == F.day(b.born)) & (F.day(a.born) == F.month(b.born))
    shared = F.size(F.array_intersect(a.codes, b.codes))
    fewer = F.least(F.size(a.codes), F.size(b.codes))
    known = F.when(a.codes.isNotNull() & b.codes.isNotNull(), F.lit(True))
    return both.select(
        "a", "b",
        _outcome("birth", a.born == b.born, (equal_parts == 2) | swapped),
        _outcome("birth_time", a.born_at == b.born_at),
        _outcome("death", a.died == b.died),
        _outcome("sex", a.sex == b.sex),
        _outcome("ethnicity", a.ethnicity == b.ethnicity),
        _outcome("race", F.arrays_overlap(a.races, b.races)),
        _outcome("diagnoses", F.when(known, (shared >= 2) & (2 * shared >= fewer)), shared >= 1))


def _chance_of_birth_dates(facts: DataFrame) -> dict[str, float]:
    """How often the birth dates of two random patients are the same or close, from the counts of all dates."""
    days = facts.where("born IS NOT NULL").groupBy(*[getattr(F, p)("born").alias(p) for p in BLOCKS[0]]).agg(
        F.count(F.lit(1)).cast("double").alias("n"))

    def pairs(*parts: str) -> float:
        n = days.groupBy(*parts).agg(F.sum("n").alias("n"))
        return n.agg(F.sum(F.col("n") * (F.col("n") - 1))).first()[0] or 0.0

    same, everyone = pairs("year", "month", "day"), pairs()
    close = pairs("year", "month") + pairs("year", "day") + pairs("month", "day") - 3 * same
    chances = {"same": (same + 1) / (everyone + 3), "close": (close + 1) / (everyone + 3)}
    return chances | {"different": 1 - sum(chances.values())}


def _chances(facts: DataFrame, patients: int) -> dict[str, dict[str, float]]:
    """How often two random patients have each outcome. Each patient is compared with about eight others."""
    group = F.pmod(F.xxhash64("pat_id", F.lit("strangers")), F.lit(max(1, patients // 8)))
    members = facts.select(group.alias("group"), F.col("pat_id").alias("a"))
    pairs = members.join(members.withColumnRenamed("a", "b"), "group").where("a < b").select("a", "b")
    outcomes = _compared(_with_facts(pairs, facts)).select(F.inline(F.array(*[
        F.struct(F.lit(fact).alias("fact"), F.col(fact).alias("outcome")) for fact in OUTCOMES])))
    counts = {(r.fact, r.outcome): r.n for r in
              outcomes.groupBy("fact", "outcome").agg(F.count(F.lit(1)).alias("n")).collect()}
    chances = {}
    for fact, names in OUTCOMES.items():
        total = sum(counts.get((fact, name), 0) + 1 for name in names)
        chances[fact] = {name: (counts.get((fact, name), 0) + 1) / total for name in names}
    return chances | {"birth": _chance_of_birth_dates(facts)}


def match_probabilities(patterns: list[tuple[dict[str, str], int]], chances: dict[str, dict[str, float]],
                        all_pairs: float, rounds: int = 200) -> list[float]:
    """The probability that the pairs of each pattern of outcomes are one person.

    ``patterns`` counts the compared pairs by their outcomes; ``all_pairs`` is
    the number of pairs of patients, compared or not. Unknown facts say nothing.
    """
    guess = {fact: dict(zip(names, FIRST_GUESS[len(names)])) for fact, names in OUTCOMES.items()}
    agree, matches, found = guess, 1.0, []
    for _ in range(rounds):
        prior = matches / all_pairs
        found = []
        for outcomes, _n in patterns:
            odds = prior * prod(agree[f][o] / chances[f][o] for f, o in outcomes.items() if o != UNKNOWN)
            found.append(odds / (odds + 1 - prior))
        matches = min(max(sum(p * n for p, (_, n) in zip(found, patterns)), 1e-6), all_pairs / 2)
        agree = {}
        for fact, names in OUTCOMES.items():
            weight = {name: GUESS_WEIGHT * guess[fact][name] for name in names}
            for p, (outcomes, n) in zip(found, patterns):
                if outcomes[fact] != UNKNOWN:
                    weight[outcomes[fact]] += p * n
            agree[fact] = {name: w / sum(weight.values()) for name, w in weight.items()}
    return found


def duplicate_patients(facts: DataFrame, least: float = 0.9) -> DataFrame:
    """Pairs of patients who are one person with a probability of at least ``least``.

    ``facts`` comes from ``patient_facts``. Returns ``pat_id_a`` and
    ``pat_id_b`` (the smaller identifier first), the outcome of each
    comparison and ``probability``. Patients without a birth date are not
    compared. Only counts by pattern of outcomes, of which there are at most a
    few thousand, reach the driver.
    """
    spark = facts.sparkSession
    work = new_work_dir(spark, "linkage")
    facts = materialize_table(facts, os.path.join(work, "facts"))
    patients = facts.count()
    pairs = materialize_table(_compared(_candidate_pairs(facts)), os.path.join(work, "pairs"))
    rows = pairs.groupBy(*OUTCOMES).agg(F.count(F.lit(1)).alias("n")).collect()
    patterns = [({fact: r[fact] for fact in OUTCOMES}, r["n"]) for r in rows]
    found = match_probabilities(patterns, _chances(facts, patients), patients * (patients - 1) / 2) if patterns else []
    likely = [(*outcomes.values(), p) for (outcomes, _), p in zip(patterns, found) if p >= least]
    schema = ", ".join(f"{fact} string" for fact in OUTCOMES) + ", probability double"
    return pairs.join(spark.createDataFrame(likely, schema), list(OUTCOMES)).select(
        F.col("a").alias("pat_id_a"), F.col("b").alias("pat_id_b"), *OUTCOMES, "probability")
