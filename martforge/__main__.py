"""Command line: run a job on a folder of staged tables, or rebuild the model.

    python -m martforge list
    python -m martforge run monthly_growth /data/staged --show 20
    python -m martforge run customer_kpis /data/staged --out /shared/exports/customer_kpis
    python -m martforge rebuild /data/staged /shared/sales_model [--resume] [--strict]
    python -m martforge rebuild-from-csv /data/raw/orders /data/raw/order_items /shared/sales_model [--strict]
"""

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from martforge import jobs
from martforge.plans.rebuild import rebuild_from_csv, rebuild_star_schema, resume_rebuild
from martforge.sources.feeds import read_feeds


def job_names() -> list[str]:
    """Public jobs taking (spark, tables_dir)."""
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"])


def main(argv=None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martforge", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("tables_dir")
    run.add_argument("--show", type=int, default=20, help="rows to print (when not writing)")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    build = sub.add_parser("rebuild", help="rebuild every model table")
    build.add_argument("tables_dir")
    build.add_argument("out_root")
    build.add_argument("--resume", action="store_true", help="keep tables already built for this input")
    build.add_argument("--strict", action="store_true", help="fail on key or column violations")
    raw = sub.add_parser("rebuild-from-csv", help="replace the staged tables by raw CSV files and rebuild every model table")
    raw.add_argument("orders_path")
    raw.add_argument("items_path")
    raw.add_argument("out_root")
    raw.add_argument("--strict", action="store_true", help="fail on key or column violations")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = spark or (SparkSession.builder.appName("martforge")
                      .config("spark.sql.session.timeZone", "UTC").getOrCreate())
    if args.command == "run":
        df = getattr(jobs, args.job)(spark, args.tables_dir)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0
    if args.command == "rebuild-from-csv":
        rebuild_from_csv(spark, args.orders_path, args.items_path, args.out_root, strict=args.strict).show(truncate=False)
        return 0
    stg_orders, stg_items = read_feeds(spark, args.tables_dir)
    build_fn = resume_rebuild if args.resume else rebuild_star_schema
    build_fn(spark, stg_orders, stg_items, args.out_root, strict=args.strict).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
