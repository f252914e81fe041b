"""Fields of comma-separated web access log lines.

A line is ``visitor,time,method,url,status,bytes,referrer,agent``.  Only visitor
and referrer are quoted when they hold commas, so a url with commas can make
several readings possible; the one with the shortest url counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.timeparts import utc_timestamp


def visitor_of(line: Column | str) -> Column:
    """The visitor field: the text before the first comma, or the whole line.

    The line is not parsed as CSV: quotes and spaces are data, nothing is
    trimmed, and an empty line or one that starts with a comma gives the empty
    visitor.  A line never fails.
    """
    c = F.col(line) if isinstance(line, str) else line
    return F.substring_index(c, ",", 1)


# Text without commas and quotes, or in quotes and without further ones.
PLAIN_OR_QUOTED = r'(?:[^,"]*|"[^"]*")'
BEFORE_URL = rf"^{PLAIN_OR_QUOTED},\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}},[A-Z]+,"
# The first place after the url's start where the fields between url and agent fit.
URL_TO_AGENT = rf"^(?s:.*?)(,[0-9]{{3}},[0-9]{{1,18}},{PLAIN_OR_QUOTED},)"


def with_access_fields(log: DataFrame, line: str = "value") -> DataFrame:
    """Add ``readable`` and the line's fields, which are null where it cannot be read.

    ``visitor, requested_at, method, url, status, bytes, referrer, agent``, as
    written but for the time, a UTC timestamp.  Two patterns are searched per
    line; the fields are then cut out by position.
    """
    head = F.regexp_extract(line, BEFORE_URL, 0)
    staged = log.withColumn("__head", head).withColumn("__rest", F.expr(f"substring(`{line}`, length(__head) + 1)"))
    staged = staged.withColumn("__middle", F.regexp_extract("__rest", URL_TO_AGENT, 1))
    url_length = "locate(__middle, __rest) - 1"
    fields = {
        "visitor": visitor_of(line),
        "requested_at": utc_timestamp(F.expr("substring_index(substring_index(__head, ',', -3), ',', 1)")),
        "method": F.expr("substring_index(substring_index(__head, ',', -2), ',', 1)"),
        "url": F.expr(f"substring(__rest, 1, {url_length})"),
        "status": F.expr("CAST(substring(__middle, 2, 3) AS INT)"),
        "bytes": F.expr("CAST(split_part(__middle, ',', 3) AS BIGINT)"),
        "referrer": F.expr("substring(__middle, 7 + length(split_part(__middle, ',', 3)), length(__middle) - 7 - length(split_part(__middle, ',', 3)))"),
        "agent": F.expr(f"substring(__rest, {url_length} + length(__middle) + 1)"),
    }
    fits = (F.col("__head") != F.lit("")) & (F.col("__middle") != F.lit("")) & fields["requested_at"].isNotNull()
    whole = F.struct(F.lit(True).alias("readable"), *(value.alias(name) for name, value in fields.items()))
    # A generator keeps the patterns from being searched again for every filter on their fields.
    packed = F.array(F.when(fits, whole))
    return staged.select(*log.columns, F.inline(packed)).withColumn("readable", F.coalesce("readable", F.lit(False)))
