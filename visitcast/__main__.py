"""Command line for the warehouse jobs.

    python -m visitcast seed      --source RAW --warehouse WH
    python -m visitcast refresh   --warehouse WH
    python -m visitcast visitors  --source RAW --warehouse WH --day 2024-03-01
    python -m visitcast weather   --source RAW --warehouse WH --day 2024-03-01
    python -m visitcast backfill  --source RAW --warehouse WH --first 2024-02-01 --last 2024-03-01
    python -m visitcast recover   --source RAW --warehouse WH

``RAW`` is a folder of raw tables (``<table>.parquet``); ``WH`` is the
warehouse root on shared storage.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from visitcast.plans import fetches, loads, tuning, warehouse
from visitcast.sources.tables import Sources, Warehouse


def _day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="visitcast")
    ap.add_argument("job", choices=["seed", "refresh", "visitors", "weather", "backfill", "recover", "correct", "fetch-visitors",
                                    "fetch-weather"])
    ap.add_argument("--source")
    ap.add_argument("--warehouse", required=True)
    ap.add_argument("--day", type=_day)
    ap.add_argument("--first", type=_day)
    ap.add_argument("--last", type=_day)
    ap.add_argument("--url", help="address of the API")
    ap.add_argument("--key-env", help="environment variable that holds the API's key on the executors")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName(f"visitcast-{args.job}").getOrCreate()
    if args.source:
        tuning.apply_recommended(spark, [args.source])
    wh = Warehouse(spark, args.warehouse)
    src = Sources(spark, args.source) if args.source else None
    if args.job == "seed":
        warehouse.seed_warehouse(wh, src)
    elif args.job == "refresh":
        warehouse.refresh_warehouse(wh)
    elif args.job == "visitors":
        loads.ingest_visitors_daily(wh, src.visitor_pages, args.day)
    elif args.job == "weather":
        loads.ingest_weather_daily(wh, src.weather_requests, src.weather_items, args.day)
    elif args.job == "backfill":
        loads.backfill(wh, src.visitor_pages, src.weather_requests, src.weather_items,
                       args.first, args.last).show(truncate=False)
    elif args.job == "recover":
        loads.recover_visitors_from_archive(wh, src.archive_lines)
    elif args.job == "correct":
        loads.correct_loaded_days(wh, src.visitor_pages)
    elif args.job == "fetch-visitors":
        fetches.fetch_visitors(wh, fetches.visitor_days(spark, args.first, args.last, args.url), key_env=args.key_env)
    elif args.job == "fetch-weather":
        fetches.fetch_forecasts(wh, fetches.forecast_calls(spark, args.first, args.last, args.url), key_env=args.key_env)


if __name__ == "__main__":
    main()
