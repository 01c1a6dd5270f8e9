"""Health and data quality metrics for device service responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.catalog import API_NAMES, HISTORY_METRICS
from wattloom.functions.columns import translate
from wattloom.operators import history, live

_POLL_RESULTS = (
    "http_errors",
    "malformed",
    "unsuccessful",
    "absent",
    "invalid",
    "delivered",
)


def summarize_poll_health(classified_polls: DataFrame) -> DataFrame:
    """Count poll failures by stage and the readings delivered for each requested serial."""
    device_polls = classified_polls.select(
        "outcome",
        F.transform(
            F.when(F.col("success"), F.col("entries")),
            lambda entry: F.struct(
                entry["device_sn"].alias("serial"),
                F.when(live.is_valid(entry), entry["collection_time"]).alias("time"),
            ),
        ).alias("answers"),
        "device_list",
    ).select(
        "outcome",
        "answers",
        F.explode(F.array_distinct(F.array_compact("device_list"))).alias("device_sn"),
    )
    device_times = F.filter(
        "answers", lambda entry: entry["serial"] == F.col("device_sn")
    )["time"]
    outcome = F.col("outcome")
    result = (
        F.when(outcome == "http_error", "http_errors")
        .when(outcome == "refused", "malformed")
        .when(outcome == "skipped", "unsuccessful")
        .when(F.size(device_times) == 0, "absent")
        .when(F.array_max(device_times).isNull(), "invalid")
        .otherwise("delivered")
    )
    # A poll with several entries for one device explodes into several rows; count only the first as a poll.
    exploded = device_polls.select(
        "device_sn",
        result.alias("result"),
        F.posexplode_outer(device_times).alias("position", "time"),
    )
    is_first_row = F.coalesce("position", F.lit(0)) == 0
    return exploded.groupBy("device_sn").agg(
        F.count_if(is_first_row).alias("polls"),
        *(
            F.count_if(is_first_row & (F.col("result") == name)).alias(name)
            for name in _POLL_RESULTS
        ),
        F.count_distinct("time").alias("distinct_readings"),
        F.max("time").alias("newest_time"),
    )


def compare_metric_units(
    classified_polls: DataFrame, classified_responses: DataFrame
) -> DataFrame:
    """Compare each known metric's reported units with the catalog. Ingestion does not validate or convert units."""
    columns = ("api_name", "unit", "device_sn")
    points = live.explode_points(classified_polls).where(
        F.col("api_name").isin(*API_NAMES)
    )
    values = points.select(F.lit("live").alias("origin"), *columns).union(
        history.items(classified_responses).select(F.lit("history"), *columns)
    )
    expected_unit = translate(
        F.col("api_name"), {metric.api_name: metric.unit for metric in HISTORY_METRICS}
    )
    return values.groupBy("origin", "api_name", "unit").agg(
        expected_unit.alias("expected_unit"),
        (F.col("unit") == expected_unit).alias("is_expected"),
        F.count("*").alias("value_count"),
        F.count_distinct("device_sn").alias("device_count"),
    )
