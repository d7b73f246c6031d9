"""Landing one consistent result per run of the paged search service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapcat.functions.json_records import parse_record, record_field
from snapcat.operators.feed import BODY, products


def land_complete(pages: DataFrame) -> DataFrame:
    """Products of runs whose every page was answered; a run with an unanswered page lands nothing."""
    complete = pages.groupBy("run_id").agg(F.bool_and("answered").alias("ok")).filter("ok").select("run_id")
    parsed = pages.join(complete, "run_id", "left_semi").withColumn(BODY, parse_record("body"))
    items = products(parsed, ["run_id", "page"])
    return items.select(
        "run_id", "page", "item",
        record_field("_product", "code").alias("code"),
        record_field("_product", "last_updated_t").alias("last_updated_t"),
        F.to_json("_product").alias("record"),
    )
