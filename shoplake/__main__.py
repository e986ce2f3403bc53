"""Command line for the stateful jobs, for a scheduler to call.

    python -m shoplake refresh --location /data/shop --target /warehouse/shop
    python -m shoplake load --location /data/shop --target /lake/landed
    python -m shoplake snapshot-products --location /data/shop --target /lake/product_history
    python -m shoplake snapshot-customers --location /data/shop --target /lake/customer_history
    python -m shoplake upsert-orders --location /data/shop --target /lake/orders

``refresh`` exits with status 1 when a check fails and the run is not published, so the
scheduler can alert; failing checks are printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys


def parse(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="shoplake")
    p.add_argument("command", choices=["refresh", "load", "snapshot-products", "snapshot-customers",
                                       "upsert-orders"])
    p.add_argument("--location", required=True, help="folder holding the landed <table>.parquet files")
    p.add_argument("--target", required=True, help="folder the job writes (shared storage on a cluster)")
    p.add_argument("--cluster", action="store_true", help="use the large-cluster session settings")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    p.add_argument("--as-of", type=dt.date.fromisoformat, default=now.date(),
                   help="date that marts report as of (default: today, UTC)")
    p.add_argument("--run-ts", type=dt.datetime.fromisoformat, default=now,
                   help="time after which orders count as future ones (default: now, UTC)")
    return p.parse_args(argv)


def main(argv: list[str] | None = None, spark=None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    if spark is None:
        from shoplake.session import build_session

        spark = build_session(f"shoplake-{args.command}", cluster=args.cluster)
    if args.command == "refresh":
        from shoplake.plans.refresh import refresh_marts

        report = refresh_marts(spark, args.location, args.target, args.as_of, args.run_ts).collect()
        failing = [r for r in report if r.status != "pass"]
        for r in failing:
            print(f"FAIL {r.check_name}: {r.failures}")
        published = bool(report) and report[0].published
        print(f"{len(report)} checks, {len(failing)} failing, published={published}, run={report[0].run_path}")
        return 0 if published else 1
    if args.command == "load":
        from shoplake.plans.loads import load_raw_tables

        load_raw_tables(spark, args.location, args.target).show(truncate=False)
    elif args.command == "snapshot-products":
        from shoplake.plans.history import snapshot_products_history

        print(snapshot_products_history(spark, args.location, args.target).count(), "product versions")
    elif args.command == "snapshot-customers":
        from shoplake.plans.history import snapshot_customers_history

        print(snapshot_customers_history(spark, args.location, args.target).count(), "customer versions")
    elif args.command == "upsert-orders":
        from shoplake.plans.loads import upsert_shop_orders

        print(upsert_shop_orders(spark, args.location, args.target).count(), "orders")
    return 0


if __name__ == "__main__":
    sys.exit(main())
