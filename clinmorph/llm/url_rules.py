"""URL filtering by host and path rules, as a sort-merge range join.

A rule's key is its host with the labels reversed, then ``)``, then its path,
for example ``org,example)/es/``. All URL keys that start with a rule's key lie
in one interval of the sort order, and such intervals are nested or disjoint.
One sorted sweep over rules and URLs therefore finds, for each URL, the last
rule started before it; the rules around that one are the only others that
can still be open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinmorph.sources.raw import table_path

#: (verdict, host, path) of the crawl's standing rules.
CRAWL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
DEFAULT_VERDICT = "allow"

#: Independent sweeps that share the URLs of one top-level domain.
SWEEPS = 256


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(F.reverse(labels), ","), F.lit(")"), path)


def _nested_rules(rules: DataFrame) -> DataFrame:
    """Each rule with the stack of rules open at its start: itself and every rule whose key starts its key.

    The ends of a key's possible outer rules are enumerated per rule and
    matched by equality, so rules are never compared in pairs.
    """
    host = F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    own = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull() & F.col("verdict").isNotNull()).select(
        host.alias("host"), "path", "verdict").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    own = own.select(_key(F.split("host", r"\."), F.col("path")).alias("key"),
                     F.size(F.split("host", r"\.")).alias("depth"),
                     F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"),
                              F.concat("host", "path").alias("rule"), "verdict").alias("rule"))
    starts = own.select("key", "depth", F.explode(F.sequence(F.instr("key", ")"), F.length("key"))).alias("__n")).select(
        "key", "depth", F.expr("left(key, __n)").alias("outer"))
    outer = own.select(F.col("key").alias("outer"), F.struct(F.col("key"), F.col("rule")).alias("open"))
    return starts.join(outer, "outer").groupBy("key", "depth").agg(F.collect_list("open").alias("stack"))


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", id_col: str = "page_id",
               default_verdict: str = DEFAULT_VERDICT, sweeps: int = SWEEPS) -> DataFrame:
    """``(id, host, path, rule, verdict)`` per input row.

    ``rules(verdict, host, path)``: a rule fits its host and all subdomains
    when the URL's path starts with the rule's path. The rule with the longest
    ``host + path`` wins, then the one with the longer host; ``rule`` is NULL
    and the verdict ``default_verdict`` where none fits. Of rules repeated
    with different verdicts, ``block`` holds. Rules with a NULL part are
    ignored. A NULL URL, or one without ``://``, has an empty host and path.
    Repeated rows each get their result; other columns are not read.

    The URLs of one top-level domain are dealt over ``sweeps`` independent
    sweeps, each of which gets that domain's rules, so a domain that holds
    most pages is not one task.
    """
    nested = _nested_rules(rules)
    deepest = F.coalesce(rules.agg(F.max(F.size(F.split("host", r"\.")))).scalar(), F.lit(0))
    pages = urls.select(F.col(id_col).alias("__id"), url_host(F.col(url_col)).alias("__host"),
                        url_path(F.col(url_col)).alias("__path"), deepest.alias("__deepest"))
    labels = F.split("__host", r"\.")
    top = F.element_at(labels, -1)
    # One key per host suffix that a rule could name; the first always stands, to keep the row.
    pages = pages.select(
        top.alias("__top"), F.pmod(F.xxhash64("__id", "__host", "__path"), F.lit(sweeps)).cast("int").alias("__sweep"),
        "__id", "__host", "__path", labels.alias("__labels"),
        F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(F.size(labels), "__deepest")))).alias("__depth"))
    pages = pages.select("__top", "__sweep", "__id", "__host", "__path", "__depth", F.lit(1).alias("__is_url"),
                         _key(F.slice("__labels", -F.col("__depth"), F.col("__depth")), F.col("__path")).alias("__key"))
    starts = nested.select(
        F.regexp_extract("key", r"^([^,)]*)", 1).alias("__top"), F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1))).alias("__sweep"),
        F.lit(0).alias("__is_url"), F.col("key").alias("__key"), F.col("stack").alias("__stack"))
    sweep = Window.partitionBy("__top", "__sweep").orderBy("__key", "__is_url").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    swept = pages.unionByName(starts, allowMissingColumns=True).withColumn(
        "__stack", F.last("__stack", ignorenulls=True).over(sweep)).where("__is_url = 1")
    fits = F.filter("__stack", lambda r: F.startswith(F.col("__key"), r["key"]))
    swept = swept.withColumn("__best", F.array_max(F.transform(fits, lambda r: r["rule"])))
    # Grouping by more columns than the sweep's keeps its partitioning: no further shuffle.
    judged = swept.groupBy("__top", "__sweep", "__id", "__host", "__path").agg(
        F.max("__best").alias("__best"), F.count(F.when(F.col("__depth") == 1, 1)).alias("__copies"))
    return judged.select(
        F.col("__id").alias(id_col), F.col("__host").alias("host"), F.col("__path").alias("path"),
        F.col("__best.rule").alias("rule"), F.coalesce("__best.verdict", F.lit(default_verdict)).alias("verdict"),
        F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("__copy")).drop("__copy")


def judge_crawled_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judges every crawled page by the standing rules."""
    rules = spark.createDataFrame(CRAWL_RULES, "verdict string, host string, path string")
    return judge_urls(spark.read.parquet(table_path(source_dir, "pages")), rules)
