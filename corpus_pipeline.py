"""Turn raw documents into packed training sequences, stage by stage.

Toxic documents go first, then exact and near copies; personal data in what is left is
replaced, and the texts are packed. Each stage gets all that the one before it kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import exact_dedup, near_dedup, packing, pseudonyms, toxicity
from tillroll.llm.queries import PSEUDONYM_KEY, held_out
from tillroll.session import work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects; the model learns from ``labels``."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    # Longer than every name in the input, so it replaces no column.
    score = max(docs.columns, key=len) + "_toxicity"
    scored = toxicity.score(docs, toxicity.train(docs, labels), score)
    return scored.where(scored[score] < toxicity.REJECT_FROM).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.keep_one_of_each(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80 % similar five-word shingles."""
    return near_dedup.keep_one_of_each_component(docs, width=5, percent=80).select(*docs.columns)


def without_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal values by pseudonyms; every document stays."""
    return pseudonyms.pseudonymise(docs, PSEUDONYM_KEY)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences; one row per piece.

    The workers also serve the other stages, so they remember fewer encoded words.
    """
    return packing.pack_documents(docs, remembered=200_000)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("private_data", without_private_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
