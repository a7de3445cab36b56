"""Run one job from the command line.

    python -m leadflow JOB DATA_DIR [--out PATH] [--master URL] [--show N]

JOB is any public function of ``leadflow.plans`` taking (spark, data_dir),
for example ``ingest_engagements``, ``lead_sync`` or ``enrich_crm_contacts``.
The result is written as Parquet to ``--out`` when given, else its first
rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from leadflow.plans import crm, delivery, engagement, enrich, ingest, leads

MODULES = (ingest, leads, crm, enrich, engagement, delivery)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m leadflow", description="Run one leadflow job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding the landed tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet (a path that does not exist yet)")
    parser.add_argument("--master", help="Spark master URL; the environment's default when omitted")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    from leadflow.session import build_session

    spark = build_session(args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
