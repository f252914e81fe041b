"""Shops: captured visits from the change topic beside sales from the till topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.codec import utf8_text
from tallyflow.functions.sales import with_sales
from tallyflow.functions.timeparts import utc_timestamp
from tallyflow.operators.changes import MESSAGE_KEY, matching_changes, with_event_day
from tallyflow.sources.broker import of_topics

SALES_TOPIC = "pos_sync"


def sales(records: DataFrame) -> DataFrame:
    """Sales of the till topic, each record once: ``partition, offset, store, ts, amount``."""
    rows = of_topics(records, SALES_TOPIC).select(*MESSAGE_KEY, "value")
    return with_sales(rows, utf8_text("value")).drop("value").distinct()


def shop_visits(records: DataFrame) -> DataFrame:
    """Every delivery of a captured visit that names its shop, with ``shop_id``."""
    return matching_changes(records).where(F.col("id").isNotNull() & F.col("shopId").isNotNull()).withColumnRenamed("shopId", "shop_id")


def visits_by_hour(records: DataFrame) -> DataFrame:
    """Distinct visits per shop and hour of the day, all days together: ``shop_id, hour, visits``.

    The hour is the one written in a valid ``yyyy-MM-dd HH:mm:ss`` capture time.
    """
    timed = shop_visits(records).where(utc_timestamp("imageTime").isNotNull())
    hour = F.substring("imageTime", 12, 2).cast("int").alias("hour")
    return timed.groupBy("shop_id", hour).agg(F.countDistinct("id").alias("visits"))


def visits_and_sales(records: DataFrame) -> DataFrame:
    """Per shop and day: ``shop_id, day, visits, sales, revenue, sales_per_visit``.

    Both topics are counted per shop and day before they are joined, so the join
    has one row per shop and day on either side.  Shops with only visits or only
    sales stay; sales per visit are null without visits.
    """
    visits = with_event_day(shop_visits(records)).groupBy("shop_id", F.col("event_day").alias("day")).agg(F.countDistinct("id").alias("visits"))
    sold = sales(records).where(F.length("ts") >= 10).groupBy(F.col("store").alias("shop_id"), F.substring("ts", 1, 10).alias("day"))
    sold = sold.agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("revenue"))
    report = visits.join(sold, ["shop_id", "day"], "full").fillna({"visits": 0, "sales": 0, "revenue": 0.0})
    return report.withColumn("sales_per_visit", F.try_divide(F.col("sales").cast("double"), F.col("visits").cast("double")))
