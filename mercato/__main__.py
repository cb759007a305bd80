"""Run one job from the command line or ``spark-submit``.

    python -m mercato top_categories /data/marketplace
    spark-submit --py-files mercato.zip mercato/__main__.py full_refresh_run /data/marketplace --root /shared/refresh

The job is any public function of ``mercato.plans.analytics``,
``mercato.plans.cleaning`` or ``mercato.plans.runs``; its result is shown,
or written as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from mercato.plans import analytics, cleaning, runs
from mercato.session import build_session

MODULES = (analytics, cleaning, runs)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__:
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "folder"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="mercato", description="Run a marketplace analytics job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding the raw tables, one Parquet file or dataset per table")
    parser.add_argument("--root", help="output folder for jobs that write")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=50, help="rows to show")
    args = parser.parse_args(argv)
    spark = build_session()
    fn = available[args.job]
    kwargs = {"root": args.root} if args.root and "root" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.folder, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
