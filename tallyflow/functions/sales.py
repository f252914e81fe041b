"""Till events: flat JSON objects such as ``{"store": "SH01", "till": 5, "amount": 15.48, "ts": "2025-05-05T00:36:37.014Z"}``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.changes import is_one_object, json_records

# Read as variants, which tell texts from numbers.
SALE_FIELDS = ("store", "ts", "amount")
SALE_SCHEMA = T.StructType([T.StructField(name, T.VariantType()) for name in SALE_FIELDS])
NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def with_sales(df: DataFrame, text: Column) -> DataFrame:
    """Rows whose text is a sale, with ``store``, ``ts`` and ``amount``.

    A sale is one JSON object with text store and ts and a numeric amount.
    """
    staged = df.withColumn("__text", text).withColumn("__objects", json_records(F.col("__text"), SALE_SCHEMA))
    store, ts, amount = (F.get("__objects", F.lit(0)).getField(name) for name in SALE_FIELDS)
    is_sale = (
        is_one_object(F.col("__text"), F.col("__objects"))
        & (F.schema_of_variant(store) == F.lit("STRING"))
        & (F.schema_of_variant(ts) == F.lit("STRING"))
        & F.schema_of_variant(amount).rlike(NUMBER_TYPES)
    )
    sale = F.struct(
        F.variant_get(store, "$", "string").alias("store"),
        F.variant_get(ts, "$", "string").alias("ts"),
        F.variant_get(amount, "$", "double").alias("amount"),
    )
    return staged.select(*df.columns, F.inline(F.array(F.when(is_sale, sale)))).where(F.col("store").isNotNull())


def sale_time(ts: Column | str) -> Column:
    """A text that is exactly ``yyyy-MM-ddTHH:mm:ss.SSSZ`` as a timestamp; anything else is null."""
    c = F.col(ts) if isinstance(ts, str) else ts
    shaped = c.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$")
    return F.when(shaped, F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")))
