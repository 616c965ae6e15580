"""Run one job from the command line.

    python -m scanlake <job> <folder> [--set NAME=VALUE]... [--show N] [--out PATH] [--format parquet|csv|json]

<job> is the name of a job in scanlake.plans (for example host_risk_score
or incremental_load_qid); <folder> holds the landing tables. ``--set`` gives the
job's other parameters, such as ``--set store=/data/store`` to go on from an
earlier run or ``--set delivery_id=7``. The result is shown, or written to PATH.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from scanlake.plans import analytics, exports, exposure, inbox, ledger, loads, reloads, remediation, reports, streams

MODULES = (reports, exposure, remediation, ledger, loads, reloads, inbox, exports, analytics, streams)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def parameter(text: str) -> tuple[str, str | int | bool]:
    """``name=value``; whole numbers and true or false are taken as such."""
    name, _, value = text.partition("=")
    if not name.isidentifier():
        raise argparse.ArgumentTypeError(f"not NAME=VALUE: {text}")
    if value.lower() in ("true", "false"):
        return name, value.lower() == "true"
    return name, int(value) if value.lstrip("-").isdigit() else value


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="scanlake", description="Run one scanlake job.")
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--set", type=parameter, action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"scanlake-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.folder, **dict(args.set))
    if args.out:
        result.write.mode("errorifexists").format(args.format).option("header", True).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
