"""Run one warehouse job from the command line.

    python -m stratum passenger_cube /data/raw --out /data/reports/passenger_cube

Without ``--out`` the first rows are printed. Job names are the ``*_job``
functions of the modules in ``stratum.plans``.
"""

from __future__ import annotations

import argparse
import importlib

MODULES = ["passengers", "rides", "loans", "risk", "topups", "client_logs", "maintenance", "drivers", "supply",
           "warehouse", "order_archive", "app_funnel",
           "passenger_store", "passenger_periods", "driver_report", "revenue_revisions", "roll_rates"]


def find_job(name: str):
    for m in MODULES:
        mod = importlib.import_module(f"stratum.plans.{m}")
        fn = getattr(mod, f"{name}_job", None)
        if fn is not None:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main() -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("job")
    ap.add_argument("root", help="folder holding the raw tables as <table>.parquet")
    ap.add_argument("--out", help="write the result here as parquet")
    ap.add_argument("--master", default=None)
    args = ap.parse_args()
    from stratum.session import build_session
    spark = build_session(args.master or "local[*]")
    df = find_job(args.job)(spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
