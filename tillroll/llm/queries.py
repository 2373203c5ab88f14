"""Runnable jobs over the tables ``documents``, ``labels``, ``pages`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, exact_dedup, near_dedup, packing, pseudonyms, token_store, toxicity
from tillroll.llm import url_trust, vector_search
from tillroll.llm.url_trust import Rule

PSEUDONYM_KEY = "replace-this-key-in-production"
URL_RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document; return digests of both."""
    return bpe.round_trip_digests(_table(spark, sf_dir, "documents"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document with the one that stays of its group of equal texts."""
    return exact_dedup.exact_groups(_table(spark, sf_dir, "documents"))


def token_id_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as binary token ids and read their places back."""
    return token_store.stored_token_ids(_table(spark, sf_dir, "documents"), end_id=0)


def private_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with personal values replaced, and how many each had."""
    documents = _table(spark, sf_dir, "documents")
    return pseudonyms.pseudonymise(documents, PSEUDONYM_KEY, count_column="replaced")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences; one row per piece."""
    return packing.pack_documents(_table(spark, sf_dir, "documents"), end_id=1)


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by URL rules and host trust."""
    return url_trust.judge_pages(_table(spark, sf_dir, "pages"), URL_RULES)


def held_out() -> Column:
    """Whether a document is held back from training: crc32 of its id, modulo 3, is 1."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity with a model that never saw the held-out labels."""
    documents = _table(spark, sf_dir, "documents")
    model = toxicity.train(documents, _table(spark, sf_dir, "labels").where(~held_out()))
    scored = toxicity.score(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.REJECT_FROM).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 100."""
    embeddings = _table(spark, sf_dir, "embeddings")
    return vector_search.nearest_vectors(embeddings, embeddings.where("vec_id % 100 = 0"), 10)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of near duplicates: four-word shingles, 85 % similar."""
    documents = _table(spark, sf_dir, "documents")
    return near_dedup.near_duplicate_components(documents, width=4, percent=85)
