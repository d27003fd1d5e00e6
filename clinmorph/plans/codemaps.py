"""A per-run snapshot of the code dictionaries and terminology maps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmorph.sources.sinks import materialize_table

# Domains whose codes must map to one row each.
SINGLE_VALUED_DOMAINS = ["sex", "ethnic_group", "race", "tobacco_user", "enc_type", "frequency"]


class CodeMaps:
    """The code map, read once per run and stored, so that Spark knows its size
    when it chooses how to join it.
    """

    def __init__(self, code_map: DataFrame):
        self.table = code_map

    @classmethod
    def snapshot(cls, code_map: DataFrame, location: str | None = None,
                 external: dict[str, DataFrame] | None = None) -> CodeMaps:
        """Reads the code map once, replacing the domains given in ``external``.

        ``external`` maps a domain to a mapping table kept outside the extract
        (columns ``code``, ``name``, ``cdm_code``; see ``external_lookup_scan``),
        for maps that live in another system, such as encounter types or
        medication frequencies.
        """
        combined = code_map
        for domain, rows in (external or {}).items():
            replacement = rows.select(F.lit(domain).alias("domain"), F.col("code").cast("string").alias("code"),
                                      F.col("name").cast("string").alias("name"),
                                      F.col("cdm_code").cast("string").alias("cdm_code"))
            combined = combined.where(F.col("domain") != F.lit(domain)).unionByName(replacement)
        return cls(materialize_table(combined, location) if location else combined)

    def domain(self, name: str) -> DataFrame:
        """The rows of one domain. Repeated rows of a single-valued domain count once,
        so they multiply no patient or order."""
        rows = self.table.where(F.col("domain") == F.lit(name)).select("code", "name", "cdm_code")
        return rows.distinct() if name in SINGLE_VALUED_DOMAINS and name != "enc_type" else rows


def multi_mapped_codes(code_map: DataFrame, domains=SINGLE_VALUED_DOMAINS) -> DataFrame:
    """(domain, code) pairs of single-valued domains with two or more rows; NULL is a code."""
    rows = code_map.where(F.col("domain").isin(*domains))
    counted = rows.groupBy("domain", "code").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.where(F.col("n_rows") > 1).select("domain", "code", "n_rows")


class MultiMappedCode(RuntimeError):
    """A single-valued code map maps one code to several rows."""


def require_single_valued(code_map: DataFrame, domains=("enc_type",)) -> None:
    """Stops the load when a code of the given domains maps to several rows."""
    bad = multi_mapped_codes(code_map, list(domains))
    shown = bad.limit(20).collect()
    if shown:
        listed = ", ".join(f"{r['domain']}:{r['code']}({r['n_rows']})" for r in shown)
        raise MultiMappedCode(f"code map has {bad.count()} multi-mapped codes, such as {listed}")
