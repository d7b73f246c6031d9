"""Command line for the catalog jobs, for ``spark-submit`` or ``python -m snapcat.cli``.

    bootstrap --dump PATH --root ROOT --as-of EPOCH [--name chocolates] [--sep TAB] [--quote SIGN]
    import    --csv-root ROOT --root ROOT
    stage     --landing PATH --root ROOT --delta PATH [--quarantine PATH]
    apply     --delta PATH --root ROOT --as-of EPOCH
    refresh   --landing PATH --root ROOT --as-of EPOCH [--quarantine PATH]
    land-feed --pages PATH --landing PATH --report PATH
    fetch     --endpoint URL --run-id N --landing PATH --report PATH [--category en:chocolates]
              [--country en:france] [--fields a,b,...] [--max-retries 3] [--rate 2] [--parallelism 8]
    preview   --root ROOT --out PATH [--rows 30]
    current   --root ROOT

Paths are anything Spark's filesystem layer reads (local, HDFS, object stores).
The landing is JSON Lines (``--layout array`` reads JSON-array files instead).
The session comes from ``spark-submit``; set ``spark.checkpoint.dir`` there.
"""

from __future__ import annotations

import argparse
import json
import sys
from dataclasses import asdict, replace

from pyspark.sql import SparkSession

from snapcat.operators.segment import spread_sample
from snapcat.plans import jobs
from snapcat.sinks.landing import read_landing
from snapcat.sources.csv_catalog import import_csv_catalog
from snapcat.sources.delimited import read_csv_table, write_csv_table
from snapcat.sources.dump import read_dump
from snapcat.sources.records import read_record_files
from snapcat.sources.snapshots import read_version, root_version
from snapcat.spec import CHOCOLATES_FR


def _landing(spark, args):
    if args.layout == "runs":
        return read_landing(spark, args.landing)
    from pyspark.sql import functions as F

    rows = read_record_files(spark, args.landing, layout=args.layout)
    return rows.select(F.lit(0).cast("bigint").alias("run_id"), F.current_timestamp().alias("landed_at"), "record")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="snapcat", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=["bootstrap", "import", "stage", "apply", "refresh", "land-feed", "fetch", "preview", "current"])
    parser.add_argument("--root")
    parser.add_argument("--name", default=CHOCOLATES_FR.name)
    parser.add_argument("--dump")
    parser.add_argument("--sep", default="\t")
    parser.add_argument("--quote", default="")
    parser.add_argument("--csv-root", dest="csv_root")
    parser.add_argument("--landing")
    parser.add_argument("--layout", choices=["runs", "lines", "array"], default="runs")
    parser.add_argument("--delta")
    parser.add_argument("--pages")
    parser.add_argument("--report")
    parser.add_argument("--quarantine")
    parser.add_argument("--as-of", type=int, dest="as_of")
    parser.add_argument("--out")
    parser.add_argument("--buckets", type=int)
    parser.add_argument("--rows", type=int, default=30)
    parser.add_argument("--endpoint")
    parser.add_argument("--run-id", type=int, dest="run_id", default=1)
    parser.add_argument("--category", default="en:chocolates")
    parser.add_argument("--country", default="en:france")
    parser.add_argument("--fields")
    parser.add_argument("--max-retries", type=int, dest="max_retries", default=3)
    parser.add_argument("--rate", type=float, default=2.0)
    parser.add_argument("--parallelism", type=int, default=8)
    args = parser.parse_args(argv)
    spec = replace(CHOCOLATES_FR, name=args.name)
    spark = SparkSession.builder.appName(f"snapcat-{args.job}").getOrCreate()

    if args.job == "bootstrap":
        dump = read_dump(spark, args.dump, args.sep, args.quote)
        out = {"published": jobs.run_bootstrap(spark, dump, args.root, args.as_of, spec, buckets=args.buckets)}
    elif args.job == "import":
        out = {"published": [path for _, path in import_csv_catalog(spark, args.csv_root, args.root, spec.name)]}
    elif args.job == "stage":
        out = {"watermark": jobs.run_stage(spark, _landing(spark, args), args.root, args.delta, spec, args.quarantine)}
    elif args.job == "apply":
        target, counts = jobs.run_apply(spark, read_csv_table(spark, args.delta), args.root, args.as_of, spec)
        out = {"published": target, **asdict(counts)}
    elif args.job == "refresh":
        target, counts = jobs.run_refresh(spark, _landing(spark, args), args.root, args.as_of, spec,
                                          quarantine_path=args.quarantine)
        out = {"published": target, **asdict(counts)}
    elif args.job == "fetch":
        searches = spark.createDataFrame([(args.run_id, args.category, args.country)],
                                         "run_id bigint, category_tag string, country_tag string")
        options = {"endpoint": args.endpoint, "max_retries": args.max_retries,
                   "requests_per_second": args.rate}
        if args.fields:
            options["param.fields"] = args.fields
        jobs.run_fetch(spark, searches, options, args.landing, args.report, args.parallelism)
        out = {"landing": args.landing, "report": args.report}
    elif args.job == "land-feed":
        jobs.run_land_feed(spark, spark.read.parquet(args.pages), args.landing, args.report)
        out = {"landing": args.landing, "report": args.report}
    elif args.job == "preview":
        write_csv_table(spread_sample(read_version(spark, args.root, spec.name), args.rows), args.out)
        out = {"preview": args.out}
    else:
        version, dir_name = root_version(spark, args.root, spec.name)
        out = {"version": version, "dir_name": dir_name}
    print(json.dumps(out))
    return 0


if __name__ == "__main__":
    sys.exit(main())
