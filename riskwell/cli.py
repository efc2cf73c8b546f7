"""Run one batch job over a folder of tables from the command line.

    python -m riskwell risk_quadrants /data/company_risk
    python -m riskwell batch_recommendations /data/company_risk --out /data/out/recs

Without --out the result is printed; with it, it is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from riskwell.plans import analysis, feed, history, ingest, modeling, quality, refresh, trials

_MODULES = [analysis, quality, feed, modeling, trials, history, ingest, refresh]
# Shared inputs of the jobs, not jobs themselves.
_INPUTS = {"prepared", "raw_joined_sources"}


def jobs() -> dict:
    """Every public job of the plan modules: functions of (spark, tables_dir)."""
    out = {}
    for mod in _MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            returns_frame = str(sig.return_annotation) == "DataFrame"
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and returns_frame and name not in _INPUTS:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="riskwell", description="Run a riskwell job over a folder of Parquet tables.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"riskwell-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
