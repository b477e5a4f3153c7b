"""Command-line entry points for schedulers.

    python -m tidemark.cli suite   SOURCE_DIR [--as-of T]   exit 0 pass, 1 fail, 2 no data
    python -m tidemark.cli gate    SOURCE_DIR [--as-of T]   exit 1 naming failed rules
    python -m tidemark.cli refresh LAKE_ROOT  [--as-of T] [--schema S]
    python -m tidemark.cli streams SOURCE LAKE_ROOT [--format F] [--option K=V ...]

``SOURCE_DIR`` is a folder of input tables; ``LAKE_ROOT`` holds the bronze,
silver and gold tables and their checkpoints.
"""

from __future__ import annotations

import argparse
import sys

from tidemark.session import build_session


def _options(pairs: list[str]) -> dict:
    return dict(p.split("=", 1) for p in pairs)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("suite", "gate"):
        p = sub.add_parser(name)
        p.add_argument("source_dir")
        p.add_argument("--as-of", default=None)
    p = sub.add_parser("refresh")
    p.add_argument("lake_root")
    p.add_argument("--as-of", default=None)
    p.add_argument("--schema", default="market")
    p = sub.add_parser("streams")
    p.add_argument("source")
    p.add_argument("lake_root")
    p.add_argument("--format", default="parquet")
    p.add_argument("--option", action="append", default=[])
    args = parser.parse_args(argv)

    spark = build_session(f"tidemark-{args.command}")
    if args.command == "suite":
        from tidemark.operators.quality import suite_exit_code
        from tidemark.plans.reports import tick_suite_recent

        rows = tick_suite_recent(spark, args.source_dir, as_of=args.as_of).collect()
        for r in rows:
            print(f"{'PASS' if r['passed'] else 'FAIL'} {r['rule']}: {r['observed']}")
        return suite_exit_code(rows)
    if args.command == "gate":
        from tidemark.operators.quality import GateFailed, enforce
        from tidemark.plans.reports import tick_gate

        try:
            enforce(tick_gate(spark, args.source_dir, as_of=args.as_of))
        except GateFailed as err:
            print(err, file=sys.stderr)
            return 1
        return 0
    if args.command == "refresh":
        from tidemark.plans.refresh import refresh
        from tidemark.streaming.medallion import LakePaths

        steps = refresh(spark, LakePaths(args.lake_root), schema=args.schema, as_of=args.as_of)
        for step, status, detail in steps:
            print(f"{step:8s} {status:8s} {detail}")
        return 0 if all(status != "failed" for _, status, _ in steps) else 1
    from tidemark.streaming.medallion import run_medallion

    run_medallion(spark, args.source, args.lake_root, args.format, _options(args.option))
    return 0


if __name__ == "__main__":
    sys.exit(main())
