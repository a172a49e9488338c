"""Command line: run one job over a data folder and show or write its result.

    python -m carepulse list
    python -m carepulse by_department /data/hospital --show 20
    python -m carepulse report_patients /data/hospital --out /results/report_patients

Under ``spark-submit`` the session comes from the submit settings; run
directly, a local session is started.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from carepulse.plans import analyses, loading, maintenance

SKIP = {"DataFrame", "SparkSession", "open_warehouse", "table_path", "delivered_lines", "delivered_patients"}


def jobs() -> dict:
    found = {}
    for module in (analyses, loading, maintenance):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and name not in SKIP and getattr(fn, "__module__", "").startswith("carepulse.plans"):
                found[name] = fn
    for not_a_table in ("publish_patient_merge", "published_warehouse"):
        found.pop(not_a_table, None)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="carepulse", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--out", help="write the result as Parquet to this path instead of printing")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            print(name)
        return
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; try 'list'")
    active = SparkSession.getActiveSession()
    if active is None:
        from carepulse.session import local_session

        active = local_session()
    result = available[args.job](active, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
