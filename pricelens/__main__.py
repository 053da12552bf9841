"""Command line: ``python -m pricelens <command> ...``.

Commands:

- ``refresh SOURCES ROOT [--format csv] [--single-line] [--true-totals]``: copy
  the sources to ``ROOT/processed``, store the mart and save the
  recommendations under ``ROOT``. ``--single-line`` tells that no CSV value
  holds a line break, so large files can be split between tasks;
  ``--true-totals`` scores prices free of the mart's join fan-out.
- ``serve ROOT [--rows N]``: show the served pricing table.
- ``query NAME SOURCES [--out PATH] [--rows N]``: run a named query over the
  source tables and show it, or save it as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import sys

from pricelens.plans import jobs, queries
from pricelens.session import build_session
from pricelens.sources.layout import Layout


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pricelens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="ingest the sources, store the mart, save recommendations")
    refresh.add_argument("sources")
    refresh.add_argument("root")
    refresh.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    refresh.add_argument("--single-line", action="store_true")
    refresh.add_argument("--true-totals", action="store_true")
    serve = sub.add_parser("serve", help="show the served pricing table")
    serve.add_argument("root")
    serve.add_argument("--rows", type=int, default=20)
    query = sub.add_parser("query", help="run a named query")
    query.add_argument("name")
    query.add_argument("sources")
    query.add_argument("--out")
    query.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "refresh":
        layout = Layout(args.root)
        jobs.raw_ingest(spark, args.sources, layout, fmt=args.format, multi_line=not args.single_line).show()
        jobs.pricing_refresh(spark, layout, true_totals=args.true_totals).show(5)
    elif args.command == "serve":
        jobs.load_served_table(spark, Layout(args.root)).show(args.rows, truncate=False)
    else:
        fn = getattr(queries, args.name, None)
        if fn is None or args.name.startswith("_"):
            parser.error(f"unknown query {args.name}")
        df = fn(spark, args.sources)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
