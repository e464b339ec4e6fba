"""Command line: list the queries, or run one over an archive folder.

    python -m stationlab list
    python -m stationlab run mean_precipitation /data/archive --show 20
    python -m stationlab run station_census /data/archive --out /data/reports/census --format csv
    python -m stationlab run temperature_extract /data/archive --param country=NZ
"""

from __future__ import annotations

import argparse
import inspect
import sys

from stationlab.catalog import catalog
from stationlab.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stationlab", description="Weather-station archive queries on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query over an archive folder")
    run.add_argument("query")
    run.add_argument("archive", help="folder holding daily_obs.parquet, station_lines.parquet, ...")
    run.add_argument("--show", type=int, default=20, help="rows to print when no output folder is given")
    run.add_argument("--out", help="write the result to this new folder")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    run.add_argument(
        "--param", action="append", default=[], metavar="NAME=VALUE", help="query parameter, e.g. country=NZ or year=2010"
    )
    args = parser.parse_args(argv)

    queries = catalog()
    if args.command == "list":
        for name, fn in queries.items():
            first_line = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:40s} {first_line}")
        return 0
    if args.query not in queries:
        print(f"unknown query {args.query!r}; run 'python -m stationlab list'", file=sys.stderr)
        return 2
    query = queries[args.query]
    try:
        params = _parameters(query, args.param)
    except ValueError as exc:
        print(str(exc), file=sys.stderr)
        return 2
    spark = build_session(master=args.master)
    result = query(spark, args.archive, **params)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


def _parameters(query, pairs: list[str]) -> dict:
    """Keyword arguments from NAME=VALUE pairs, converted to the type of the parameter's default."""
    signature = inspect.signature(query)
    out = {}
    for pair in pairs:
        name, sep, text = pair.partition("=")
        if not sep or name not in signature.parameters or name in ("spark", "root"):
            raise ValueError(f"unknown parameter {pair!r} for {query.__name__}")
        default = signature.parameters[name].default
        if isinstance(default, bool):
            out[name] = text.lower() in ("1", "true", "yes")
        elif isinstance(default, (int, float)):
            out[name] = type(default)(text)
        elif isinstance(default, (tuple, list)):
            out[name] = tuple(part for part in text.split(",") if part)
        else:
            out[name] = text
    return out


if __name__ == "__main__":
    sys.exit(main())
