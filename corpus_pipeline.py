"""From raw documents to token ids: drop toxic texts, near copies and leaked test items, mask secrets, encode.

Every stage takes and returns all columns of the documents, whatever their names.
Rows are told apart by id and text together, so rows with a null id, and different
texts that share an id, are judged each on its own text. Null texts count as empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmkit.llm import byte_bpe, decontamination, near_duplicates, secrets, toxicity
from rfmkit.llm.corpus import read_table
from rfmkit.session import checkpoint_dir


def keyed(docs: DataFrame) -> DataFrame:
    """``key`` (a hash of id and text), ``id``, ``text``, and the whole row as ``row``."""
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").alias("id"), "text", F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, does not reject."""
    sample = toxicity.labelled_sample(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    scored = toxicity.score_texts(docs.select("text", F.struct("*").alias("row")), toxicity.train_on(sample))
    return scored.where(F.col("score") < 0.5).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that of the least id, and all that have none.

    Of rows with equal id and text one stays. An id that is not null goes before a null one.
    """
    rows = keyed(docs)
    found = near_duplicates.near_duplicates(rows.select(F.col("key").alias("doc_id"), "text"), width=5, percent=80)
    groups = found.select(F.col("doc_id").alias("key"), F.col("component_id").alias("group")).distinct()
    ids = rows.select("key", "id").distinct()
    first = F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", "key"))
    kept = groups.join(ids, "key").groupBy("group").agg(first.alias("first")).select("first.key")
    return rows.select("key", "row").dropDuplicates(["key"]).join(kept, "key", "left_semi").select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, nor the whole of its question or answer."""
    rows = keyed(docs)
    leaks = decontamination.find_leaks(rows.select(F.col("key").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with live-looking secrets masked."""
    return secrets.mask_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the token ids of their texts."""
    return byte_bpe.encode_documents(docs, byte_bpe.read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("secrets", mask_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each result written to the shared folder and read again."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
