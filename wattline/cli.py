"""Command line: load CSV files, run the full refresh, the exports, or one query.

    python -m wattline load    --input /deliveries/2025 --output /data/energy/2025
    python -m wattline refresh --input /data/energy/2025 --output /warehouse/energy
    python -m wattline export  --input /data/energy/2025 --output /warehouse/energy
    python -m wattline query top_inefficient_buildings --input /data/energy/2025 --output /reports/top10

On a cluster, ship the package with ``spark-submit --py-files wattline.zip``
and submit a script that calls ``wattline.cli.main()``.

``load`` reads CSV files (``meter_readings/*.csv``, ``building_metadata.csv`` and
``weather_hourly.csv``) and writes the input folder of the other commands, which
holds meter_readings.parquet, building_metadata.parquet and
weather_hourly.parquet. A query's result is written to ``--output`` as
Parquet (or ``--format csv`` / ``json``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from wattline.plans import jobs, load, refresh
from wattline.sources.export import export_table


def query_names() -> list[str]:
    """Jobs runnable by name: public functions of ``jobs`` taking (spark, input_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and params[:2] == ["spark", "input_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wattline", description="Building-energy analytics on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    for command in ("load", "refresh", "export"):
        p = sub.add_parser(command)
        p.add_argument("--input", required=True)
        p.add_argument("--output")
    q = sub.add_parser("query")
    q.add_argument("name", choices=query_names())
    q.add_argument("--input", required=True)
    q.add_argument("--output", required=True)
    q.add_argument("--format", choices=("parquet", "csv", "json"), default="parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"wattline-{args.command}").getOrCreate()
    if args.command == "load":
        print(load.load_csv_folder(spark, args.input, args.output).count(), "readings loaded")
    elif args.command == "refresh":
        refresh.full_refresh(spark, args.input, args.output).show(truncate=False)
    elif args.command == "export":
        refresh.export_dashboard_tables(spark, args.input, args.output).show(truncate=False)
    else:
        result = getattr(jobs, args.name)(spark, args.input)
        if args.format == "parquet":
            result.write.mode("overwrite").parquet(args.output)
        else:
            export_table(result, args.output, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
