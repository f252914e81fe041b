"""Find credentials in texts, and drop the false alarms with a random forest.

A scan proposes every long run of key-like characters, and every value assigned
to a name such as ``password``, however short.  Most are no secrets: long words,
numbers, digests, calls, placeholders.  A random forest trained on labelled findings
tells them apart by length, how kinds of characters follow each other, how
much of the run common words cover, and the path and words around it.  The forest
sees none of the patterns that label findings where nobody has, only what stands
there, so a label that doesn't fit what similar findings have is overruled.  All
of it runs as Spark SQL expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.components import stored
from tallyflow.llm.texts import read_table

RUN = "[A-Za-z0-9_+/-]{16,}"
#: Characters before a candidate that are looked at.
CONTEXT_CHARS = 40
#: Findings that are learned from, at most, chosen by a hash.
SAMPLE_FINDINGS = 50_000
DICTIONARY_WORDS = 300
#: Neighbouring words and signs are told apart by this many hashes.
NEIGHBOURS = 64

#: Forms of keys that services issue.
ISSUED_KEY = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk_live_[A-Za-z0-9]{24}|xox[abp]-[A-Za-z0-9-]{20,}|AIza[A-Za-z0-9_-]{35})$"
#: Names that announce a secret, with a value assigned to them.
ANNOUNCED = r"""(?i)(?:password|passwd|pwd|secret|token|api.?key|access.?key|credential)s?["']?\s*+[=:]{1,2}+>?+\s*+["']?+"""
ASSIGNED_SECRET = f"{ANNOUNCED}$"
#: A value in quotes ends at the closing one or with its line; any other at white space, less closing punctuation.
VALUE = r"""(?<=")[^"\r\n][^\r\n]*?(?=(?<!\\)"|[\r\n]|\z)|(?<=')[^'\r\n][^\r\n]*?(?=(?<!\\)'|[\r\n]|\z)|(?<!["'])[^\s"']\S*(?<![,;.)\]}>"'])|(?<!["'])[^\s"']"""
#: Values that give no secret away: short plain words and numbers, variables, placeholders, calls and look-ups.
NO_SECRET = r"^([A-Za-z_]{1,15}|[0-9.]{1,5}|\p{Punct}+|[$<{%].*|[A-Za-z_][A-Za-z0-9_.]*[(\[].*|[A-Za-z_]{1,15}[.][A-Za-z_.]*)$"

FEATURES = {
    "length": "least(length(candidate), 200)",
    "digits": "regexp_count(candidate, '[0-9]') / length(candidate)",
    "uppers": "regexp_count(candidate, '[A-Z]') / length(candidate)",
    "case_changes": "regexp_count(candidate, '(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]') / length(candidate)",
    "digit_changes": "regexp_count(candidate, '(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]') / length(candidate)",
    "different": "size(array_distinct(split(candidate, ''))) / least(length(candidate), 66)",
    "hexadecimal": "CAST(candidate RLIKE '^[0-9a-f]+$' AS INT)",
    "symbols": "regexp_count(candidate, '[^A-Za-z0-9_+/-]') / length(candidate)",
    "example_path": "CAST(coalesce(path, '') RLIKE '(?i)test|example|sample|mock|fixture|doc' AS INT)",
}


def common_words(docs: DataFrame, text_col: str = "text", most: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of three letters or more, longest first, from a summary of bounded size."""
    found = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(r"\b[a-z]{3,12}\b"), F.lit(0))).alias("word"))
    top = found.agg(F.expr(f"approx_top_k(word, {most}, {20 * most})").alias("top")).first().top
    return sorted((r.item for r in top or []), key=lambda w: (-len(w), w))


def propose(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """One row per candidate: the document's id, the ``finding``'s number in it, ``path``, ``before`` and ``candidate``.

    Every run counts, also several in one word.  After the runs come the values
    assigned to names that announce a secret, unless such a value is a run itself.
    A null or empty text has none.
    """
    # Marks around each run cut the text into parts: what stands between runs, and the runs, by turns.
    text = F.replace(F.col(text_col), F.lit("\x01"), F.lit(" "))
    parts = F.split(F.regexp_replace(text, f"({RUN})", "\x01$1\x01"), "\x01")
    runs = F.expr(
        f"""transform(
            IF(size(parts) > 1, sequence(1, size(parts) - 2, 2), array()),
            at -> struct(right(concat(IF(at > 2, parts[at - 2], ''), parts[at - 1]), {CONTEXT_CHARS}) AS before, parts[at] AS candidate)
        )"""
    )
    # The value is only looked at, not consumed, so names inside a value are found too.
    names, values = (F.regexp_extract_all(F.col(text_col), F.lit(f"({ANNOUNCED})(?=({VALUE}))"), F.lit(group)) for group in (1, 2))
    assigned = F.filter(
        F.zip_with(names, values, lambda name, value: F.struct(F.right(name, F.lit(CONTEXT_CHARS)).alias("before"), value.alias("candidate"))),
        lambda found: ~found["candidate"].rlike(f"^{RUN}$"),
    )
    cut = docs.select(F.col(id_col).alias("id"), F.col(path_col).cast("string").alias("path"), parts.alias("parts"), assigned.alias("assigned"))
    return cut.select("id", "path", F.posexplode(F.concat(runs, F.coalesce("assigned", F.array()))).alias("finding", "run")).select("id", "finding", "path", "run.before", "run.candidate")


def label_by_form(findings: DataFrame) -> DataFrame:
    """Labels for findings where nobody has given any: 1 for issued keys and for telling values assigned to a name that announces a secret."""
    is_secret = F.col("candidate").rlike(ISSUED_KEY) | (F.col("before").rlike(ASSIGNED_SECRET) & ~F.col("candidate").rlike(NO_SECRET))
    return findings.withColumn("label", F.coalesce(is_secret, F.lit(False)).cast("double"))


def describe(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """Adds the vector ``features``. ``dictionary`` has plain lower-case words."""
    values = findings.select("*", *(F.expr(rule).cast("double").alias(f"_{name}") for name, rule in FEATURES.items()))
    left_over = F.length(F.regexp_replace(F.lower("candidate"), "|".join(dictionary) or "$.", ""))
    values = values.withColumn("_word_share", 1 - left_over / F.length("candidate"))
    near = F.regexp_extract_all(F.lower("before"), F.lit(r"[a-z]+|[^a-z0-9\s]"), F.lit(0))
    values = values.withColumn("_near", F.slice(F.reverse(near), 1, 4))
    values = HashingTF(numFeatures=NEIGHBOURS, binary=True, inputCol="_near", outputCol="_neighbours").transform(values)
    names = [f"_{name}" for name in (*FEATURES, "word_share", "neighbours")]
    return VectorAssembler(inputCols=names, outputCol="features").transform(values).drop(*names, "_near")


def judge(findings: DataFrame, labelled: DataFrame, dictionary: list[str], sample: int = SAMPLE_FINDINGS) -> DataFrame:
    """Adds ``chance``, that a finding is a secret, from a forest trained on ``labelled`` findings.

    If all labels are equal there is nothing to learn, and that label is the chance.
    """
    counts = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return findings.withColumn("chance", F.lit(next(iter(counts), 0.0)))
    share = int(1_000_000 * min(1, sample / sum(counts.values())))
    rows = describe(labelled.where(F.pmod(F.xxhash64("id", "finding"), F.lit(1_000_000)) < share), dictionary)
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=1).fit(rows.select("features", "label"))
    judged = forest.transform(describe(findings, dictionary))
    return judged.withColumn("chance", vector_to_array("probability")[1]).select(*findings.columns, "chance")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate of every document with its chance of being a secret. The value itself is only given as a digest."""
    docs = read_table(spark, tables_dir, "documents")
    findings = stored(propose(docs), "secret-findings")
    judged = judge(findings, label_by_form(findings), common_words(docs))
    return judged.select(
        F.col("id").alias("doc_id"),
        "finding",
        F.length("candidate").alias("n_chars"),
        F.sha2(F.col("candidate").cast("binary"), 256).alias("sha256"),
        "chance",
        (F.col("chance") >= 0.5).alias("is_secret"),
    )
