"""Content that repeats: files landed twice and messages sent twice.

Content is compared by digests, so that it isn't shuffled to find its like.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE = ("path", "line_no", "value")
FILE_PARTS = 64


def fingerprints(lines: DataFrame) -> DataFrame:
    """One fingerprint per file, whatever the order of its rows: ``path, fingerprint``.

    Each distinct line gives a 128-bit hash, in four parts; the parts are summed
    within each task first, so no file is gathered in one.  Repeated rows add
    nothing: they are dropped by path, line number and hash, without their text.
    """
    digest = F.md5(F.concat_ws(":", F.col("line_no").cast("string"), F.coalesce("value", F.lit("null:"))))
    parts = [f"part{i}" for i in range(4)]
    hashed = lines.select("path", "line_no", digest.alias("digest")).distinct()
    hashed = hashed.select("path", *[F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long").alias(p) for i, p in enumerate(parts)])
    sums = hashed.groupBy("path").agg(F.count(F.lit(1)).alias("lines"), *[F.sum(p).alias(p) for p in parts])
    return sums.select("path", F.struct("lines", *parts).alias("fingerprint"))


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Files with the same content as one with a smaller path: ``path, kept_path``.

    Content is the set of numbered lines, by exact code points.  Files with equal
    fingerprints are compared line by line before one is called a duplicate.
    """
    marked = fingerprints(lines)
    kept = marked.groupBy("fingerprint").agg(F.min("path").alias("kept_path"), F.count(F.lit(1)).alias("files")).where("files > 1")
    alike = marked.join(kept, "fingerprint").where(F.col("path") != F.col("kept_path")).select("path", "kept_path")
    # Equal numbers of lines and none missing from the kept file: the contents are equal.
    # A file's lines are dealt out in parts, so that a large one isn't read by one task.
    parts = alike.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(FILE_PARTS - 1))))
    dealt = lines.select(*LINE, F.pmod(F.xxhash64("line_no"), F.lit(FILE_PARTS)).cast("int").alias("part"))
    theirs = dealt.join(parts, ["path", "part"]).drop("part").distinct()
    own = lines.select(*(F.col(c).alias(f"kept_{c}") for c in LINE))
    same = (theirs["kept_path"] == own["kept_path"]) & theirs["line_no"].eqNullSafe(own["kept_line_no"]) & theirs["value"].eqNullSafe(own["kept_value"])
    differing = theirs.join(own, same, "left_anti").select("path").distinct()
    return alike.join(differing, "path", "left_anti")


def retried_messages(records: DataFrame) -> DataFrame:
    """Records whose key and payload stand at an earlier offset too: ``topic, partition, offset, first_offset``.

    Repeated deliveries of one offset are one record, and records without payload
    are left out.  Null keys are alike, and differ from empty ones.  A payload
    sent very often is reduced to its first and last offset within each task.
    """
    content = F.sha2(F.concat(F.coalesce(F.sha2("key", 256), F.lit("null")), F.sha2("value", 256)), 256)
    sent = records.where(F.col("value").isNotNull()).select("topic", "partition", "offset", F.unhex(content).alias("content"))
    group = ["topic", "partition", "content"]
    repeated = sent.groupBy(*group).agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
    repeated = repeated.where("first_offset < last_offset").drop("last_offset")
    return sent.join(repeated, group).where("offset > first_offset").select("topic", "partition", "offset", "first_offset").distinct()
