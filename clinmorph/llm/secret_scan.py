"""Finding credentials in text: known shapes, and strings that look random.

Strings without a known shape are judged by the Shannon entropy of a window
that slides over them. Counts of the characters in the window are updated by
one character in and one out, and each character class has its own threshold,
since 16 hexadecimal digits cannot be as varied as 64 characters.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmorph.sources.raw import table_path

#: (kind, pattern, group whose length counts, least length).
KNOWN_SHAPES = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
#: A long run of the characters that encoded keys are made of.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
#: A part of such a run between the characters that also join words, judged by its own characters.
PART = r"[A-Za-z0-9+]{20,}"
WINDOW = 20
#: (characters, least entropy in bits of some window), the first class that holds all characters applies.
#: Of random keys of 20 characters, the shortest that count, at most about 3% stay below, of longer ones fewer.
#: Letters of one case are mostly long words, as varied as random letters, so their bound is higher and misses more.
CLASSES = [
    (string.digits, math.inf),
    (string.digits + "abcdef", 2.9),
    (string.digits + "ABCDEF", 2.9),
    (string.ascii_lowercase, 4.1),
    (string.ascii_uppercase, 4.1),
    (string.ascii_uppercase + string.digits, 3.2),
    (string.ascii_lowercase + string.digits, 3.35),
    (string.ascii_letters, 3.5),
    (string.ascii_letters + string.digits + "+", 3.6),
    (string.ascii_letters + string.digits + "+/_-", 3.7),
]
#: A part of a path, title or file name: words joined by capitals, abbreviations, years, dates, numbers with a few letters.
PLAIN = r"(?:[0-9]{0,4}(?:[A-Z]?[a-z]+(?:[A-Z][a-z]{2,})*[A-Z]{0,3}|[A-Z]+)[0-9]{0,4}|[A-Za-z]{0,3}[0-9]{1,8}|[A-Za-z0-9]{1,4})"
#: Strings that look random but are public: UUIDs, alphabets, placeholders, plain parts joined in any way, words joined by capitals.
ALLOWED = [
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)abcdefghij|0123456789|example|placeholder",
    rf"^[+/_-]*{PLAIN}(?:[+/_-]+{PLAIN})+[+/_-]*$",
    r"^([A-Z]|[a-z]{2,}[A-Z])[a-z]{2,}([A-Z][a-z]{2,}|As|At|By|Id|If|In|Is|Of|On|Or|To)*$",
]


def _matches(text: Column, pattern: str, group: int, least: int, kind: str, order: int) -> Column:
    """Spans of a pattern's matches: their positions follow from the lengths of the pieces between them."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.zip_with(F.split(text, pattern, -1), F.arrays_zip(whole.alias("whole"), counted.alias("counted")),
                       lambda gap, m: F.struct(F.length(gap).alias("gap"), m["whole"].alias("value"),
                                               F.length(m["counted"]).alias("counted")))
    parts = F.filter(parts, lambda p: p["value"].isNotNull())
    span = "struct<start:int,order:int,end:int,kind:string,value:string>"
    placed = F.aggregate(
        parts, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans")),
        lambda acc, p: F.struct(
            (acc["at"] + p["gap"] + F.length(p["value"])).alias("at"),
            F.when(p["counted"] >= least, F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + p["gap"]).alias("start"), F.lit(order).alias("order"),
                (acc["at"] + p["gap"] + F.length(p["value"])).alias("end"), F.lit(kind).alias("kind"),
                p["value"].alias("value")).cast(span)))).otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast(f"array<{span}>"))


def highest_entropy(value: Column, characters: str, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits, of any ``window`` characters in a row.

    With c occurrences of each character in the window, the entropy is
    ``log2(window) - sum(c * log2(c)) / window``; moving on by one character
    changes two terms of the sum.
    """
    term = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])
    place = lambda i: F.instr(F.lit(characters), F.substring(value, i, F.lit(1)))
    count = lambda counts, k: F.coalesce(F.get(counts, k - 1), F.lit(0))
    grown = lambda counts, k: F.get(term, count(counts, k) + 1) - F.get(term, count(counts, k))
    shrunk = lambda counts, k: F.get(term, count(counts, k) - 1) - F.get(term, count(counts, k))

    def step(acc, i):
        come, gone = place(i), F.when(i > window, place(i - window)).otherwise(0)
        total = F.when(come == gone, acc["total"]).otherwise(
            acc["total"] + grown(acc["counts"], come) + F.when(gone > 0, shrunk(acc["counts"], gone)).otherwise(0.0))
        counts = F.transform(acc["counts"], lambda c, k: c + (k == come - 1).cast("int") - (k == gone - 1).cast("int"))
        return F.struct(counts.alias("counts"), total.alias("total"),
                        F.when(i >= window, F.least(acc["least"], total)).otherwise(acc["least"]).alias("least"))

    start = F.struct(F.array_repeat(F.lit(0), len(characters)).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(math.inf).alias("least"))
    return F.aggregate(F.sequence(F.lit(1), F.length(value)), start, step,
                       lambda acc: F.lit(math.log2(window)) - acc["least"] / window)


def _looks_random(value: Column, allowed: list[str]) -> Column:
    verdict = F.lit(False)
    for characters, least in reversed(CLASSES):
        high = F.lit(False) if math.isinf(least) else highest_entropy(value, characters) >= least
        verdict = F.when(F.translate(value, characters, "") == "", high).otherwise(verdict)
    for pattern in allowed:
        verdict = F.when(value.rlike(pattern), False).otherwise(verdict)
    return verdict


def find_secrets(docs: DataFrame, text_col: str = "text", allowed: list[str] = ALLOWED) -> DataFrame:
    """Adds ``known_secrets`` (spans with a known shape) and ``random_strings`` to every row.

    Each is an array of ``(start, order, end, kind, value)`` in code points,
    ``end`` exclusive. Random-looking strings are looked for in what the known
    secrets leave of the text, so a key joined to one of them is found too. A run
    joined by ``/``, ``_`` or ``-`` is judged as a whole, and if it does not look
    random, each long part of it by itself. The allow-list holds for
    random-looking strings only. NULL and empty texts have no spans. Columns of
    these two names are replaced; rows are never dropped, merged or shuffled.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.array_sort(F.concat(*[
        _matches(text, pattern, group, least, kind, k) for k, (kind, pattern, group, least) in enumerate(KNOWN_SHAPES)]))
    rest = F.aggregate("known_secrets", text, lambda left, s: F.overlay(
        left, F.repeat(F.lit(" "), s["end"] - s["start"]), s["start"] + 1))
    found = docs.withColumn("known_secrets", known).withColumn("__rest", rest)
    loose = lambda pattern, only="": F.filter(
        _matches(F.col("__rest"), pattern, 0, WINDOW, "entropy", len(KNOWN_SHAPES)),
        lambda s: s["value"].rlike(only) & _looks_random(s["value"], allowed))
    found = found.withColumns({"__joined": loose(CANDIDATE, "[/_-]"), "random_strings": loose(PART)})
    parts = F.filter("random_strings", lambda s: ~F.exists(
        "__joined", lambda j: (j["start"] <= s["start"]) & (s["end"] <= j["end"])))
    return found.withColumn("random_strings", F.array_sort(F.concat("__joined", parts))).drop("__rest", "__joined")


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Replaces every secret in the text by ``mark``; other columns, and texts without secrets, stay as they are."""
    found = find_secrets(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")))
    spans = F.array_sort(F.concat("known_secrets", "random_strings"))
    done = F.aggregate(
        spans, F.struct(F.lit(1).alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"] + 1).alias("at"),
            F.when(s["start"] + 1 < acc["at"], acc["out"]).otherwise(F.concat(
                acc["out"], F.substring("text", acc["at"], s["start"] + 1 - acc["at"]), F.lit(mark))).alias("out")),
        lambda acc: F.concat(acc["out"], F.substring("text", acc["at"], F.length("text"))))
    clean = F.when(F.size(F.concat("known_secrets", "random_strings")) > 0, done).otherwise(F.col("text"))
    return found.select(*[clean.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds secrets, without the secrets themselves."""
    found = find_secrets(spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("known_secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind, *_ in KNOWN_SHAPES],
                        F.sha2(listed(F.col("known_secrets")), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("known_secrets", "random_strings"))).alias("spans"))
