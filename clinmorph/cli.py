"""Command line: run the whole research load, or one job, on a raw extract.

    python -m clinmorph.cli build --source DIR --output DIR --crosswalks DIR \
        --secret-file FILE --site-id SITE1 \
        [--earlier-crosswalks DIR] [--external-map DOMAIN=FOLDER ...]
    python -m clinmorph.cli run JOB --source DIR --output DIR

The secret is read from a file (or ``-`` for standard input) so that it never
appears in the process list. ``build`` writes the three crosswalks under
``--crosswalks`` and the ten research tables under ``--output``; keep the two
apart, since crosswalks and secret together re-identify patients. With
``--earlier-crosswalks``, known patients, visits and providers keep the keys of
that earlier load. ``--external-map`` takes a code map domain from a Parquet
table (code, name, cdm_code) kept outside the extract.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from clinmorph.plans import load, runs
from clinmorph.sources.raw import external_lookup_scan
from clinmorph.sources.schemas import PATIENT_MERGE


def _secret(path: str) -> str:
    text = sys.stdin.read() if path == "-" else open(path, encoding="utf-8").read()
    secret = text.strip()
    if not secret:
        raise SystemExit("the secret file is empty")
    return secret


def _external_map(text: str) -> tuple[str, str]:
    domain, _, location = text.partition("=")
    if not domain or not location:
        raise argparse.ArgumentTypeError("expected DOMAIN=FOLDER")
    return domain, location


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clinmorph")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="build the crosswalks and the ten research tables")
    build.add_argument("--source", required=True)
    build.add_argument("--output", required=True)
    build.add_argument("--crosswalks", required=True)
    build.add_argument("--secret-file", required=True)
    build.add_argument("--site-id", required=True)
    build.add_argument("--earlier-crosswalks")
    build.add_argument("--external-map", action="append", default=[], type=_external_map)
    build.add_argument("--patient-merges", help="folder of merged patient identifiers")
    one = sub.add_parser("run", help="run one job and write its result as Parquet")
    one.add_argument("job")
    one.add_argument("--source", required=True)
    one.add_argument("--output", required=True)
    one.add_argument("--secret-file")
    one.add_argument("--site-id")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"clinmorph-{args.command}").getOrCreate()
    if args.command == "build":
        columns = T.StructType([T.StructField(c, T.StringType()) for c in ("code", "name", "cdm_code")])
        maps = {domain: external_lookup_scan(spark, location, "parquet", columns) for domain, location in args.external_map}
        merges = external_lookup_scan(spark, args.patient_merges, "parquet", PATIENT_MERGE) if args.patient_merges else None
        report = load.build_cdm(spark, args.source, args.output, args.crosswalks, _secret(args.secret_file),
                                args.site_id, external_maps=maps, earlier_crosswalks=args.earlier_crosswalks,
                                patient_merge=merges)
        report.show(truncate=False)
        return 0
    if args.secret_file:
        spark.conf.set("spark.clinmorph.secret", _secret(args.secret_file))
    if args.site_id:
        spark.conf.set("spark.clinmorph.site_id", args.site_id)
    job = getattr(runs, args.job, None)
    if job is None:
        raise SystemExit(f"unknown job {args.job}")
    job(spark, args.source).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
