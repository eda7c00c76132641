"""Command line: ``python -m aislewise <command> ...``.

Commands
--------
refresh  SOURCE ROOT [--prefix P]          rebuild all layer tables (and quarantines) from delivered tables
load     FILES ROOT [--prefix P]           the same from dropped delimited files
publish  SOURCE ROOT TARGET VERSION        refresh, then export gold snapshot VERSION to TARGET
audit    SOURCE                            validate the dropped files before ingestion

SOURCE is a folder of delivered Parquet tables; FILES one with the subfolders
sales, aisles, departments, products, orders, lines_prior and lines_train; ROOT is where the layer
tables are written. Spark settings (master, ``spark.checkpoint.dir`` ...) come
from ``spark-submit`` or the environment, as usual.
"""

from __future__ import annotations

import argparse

from aislewise.plans import refresh
from aislewise.session import build_session
from aislewise.sources.layers import LayerStore
from aislewise.sources.tables import read_source


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="aislewise", description="Retail layer tables on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("refresh", help="rebuild bronze, silver and gold")
    p.add_argument("source")
    p.add_argument("root")
    p.add_argument("--prefix", default="aislewise")
    p = sub.add_parser("load", help="rebuild bronze, silver and gold from dropped files")
    p.add_argument("files")
    p.add_argument("root")
    p.add_argument("--prefix", default="aislewise")
    p = sub.add_parser("publish", help="refresh, then export a gold snapshot version")
    p.add_argument("source")
    p.add_argument("root")
    p.add_argument("target")
    p.add_argument("version", type=int)
    p.add_argument("--prefix", default="aislewise")
    p = sub.add_parser("audit", help="validate dropped files")
    p.add_argument("source")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "audit":
        refresh.landing_file_audit(read_source(spark, args.source, "landing_lines")).show(truncate=False)
        return
    store = LayerStore(spark, args.root, prefix=args.prefix)
    if args.command == "load":
        counts, checks = refresh.refresh_from_files(store, args.files)
    else:
        counts, checks = refresh.refresh_from_tables(store, args.source)
    counts.show(truncate=False)
    checks.show(truncate=False)
    refresh.refresh_silver_extras(store).show(truncate=False)
    if args.command == "publish":
        refresh.publish_gold_snapshots(store, args.target, args.version).show(truncate=False)


if __name__ == "__main__":
    main()
