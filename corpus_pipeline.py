"""From raw documents to training tokens.

Stages run in order; each one's result is written as Parquet and read back as
the next one's input, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.llm.components import stored
from tallyflow.llm.contamination import remove_contaminated
from tallyflow.llm.fertility import keep_good
from tallyflow.llm.personal_data import mask_personal_data
from tallyflow.llm.similar_texts import keep_one_each
from tallyflow.llm.texts import read_table
from tallyflow.llm.tokens import round_trip


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id of each near-duplicate group."""
    return keep_one_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the evaluation items in ``benchmark``."""
    return remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask email addresses, IP addresses, card and phone numbers in the texts."""
    return mask_personal_data(docs)


def tokenization(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts: token ids per document."""
    return round_trip(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
