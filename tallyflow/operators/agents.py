"""Views and checks of events delivered by log-collection agents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.codec import is_utf8

EVENT_KEY = ["agent", "event_seq"]


def events_per_host(events: DataFrame) -> DataFrame:
    """Deliveries per originating ``host`` and ``category`` header: ``host, category, cnt``.

    Header keys match exactly; an absent header is null, its own group.
    """
    return events.groupBy(
        F.try_element_at("headers", F.lit("host")).alias("host"),
        F.try_element_at("headers", F.lit("category")).alias("category"),
    ).agg(F.count(F.lit(1)).alias("cnt"))


def body_quarantine(events: DataFrame) -> DataFrame:
    """Distinct events whose body is empty or not UTF-8: ``agent, event_seq, reason, body``.

    Bodies holding line breaks are valid.
    """
    reason = F.when(F.length("body") == 0, F.lit("empty")).when(~is_utf8("body"), F.lit("not_utf8"))
    return (
        events.select(*EVENT_KEY, reason.alias("reason"), "body")
        .where(F.col("reason").isNotNull())
        .distinct()
    )
