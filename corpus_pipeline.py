"""From raw documents to training sequences: five stages, each written as Parquet before the next reads it.

Toxic documents go, then documents of poor quality, then all but one of each
group of near-duplicates.  The rest is mixed to the sources' target weights and
packed into sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.mixing import mix_sources
from vaultline.llm.near_duplicates import near_duplicates
from vaultline.llm.packing import pack_documents
from vaultline.llm.quality import judge_quality, train_quality
from vaultline.llm.toxicity import score_toxicity, train_toxicity
from vaultline.session import checkpoint_root


def _keyed(docs: DataFrame) -> DataFrame:
    """Add row_key.  Rows may share an id or have none, so id, source and text together tell them apart.

    The constants keep a missing value apart from one of another column.
    """
    return docs.withColumn("row_key", F.xxhash64("doc_id", F.lit(0), "text", F.lit(1), "source"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic; each row is judged by its own text, whatever its id.

    Without text a document is not toxic; repeated rows stay or go alike; an empty table stays empty.
    """
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), held_out=None)
    toxic = score_toxicity(_keyed(docs), model, id_column="row_key").where("predicted = 1").select(
        F.col("doc_id").alias("row_key")).distinct()
    return _keyed(docs).join(toxic, "row_key", "left_anti").select(*docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; each row is judged by its own text, whatever its id.

    Without text a document does not pass; repeated rows stay or go alike; an empty table stays empty.
    """
    trees = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    poor = judge_quality(_keyed(docs), trees, id_column="row_key").where("not kept").select(
        F.col("doc_id").alias("row_key")).distinct()
    return _keyed(docs).join(poor, "row_key", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group whose five-word shingles are at least 80 % similar.

    Rows may share an id or have none, so id and text together tell them apart; of rows equal in both, one stays.
    """
    # The constant keeps an id without a text apart from the same text without an id.
    named = docs.withColumn("row_key", F.xxhash64("doc_id", F.lit(0), "text"))
    groups = near_duplicates(named, id_column="row_key").select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))
    kept = named.select("row_key", "doc_id").join(groups, "row_key").groupBy("component_id").agg(first.alias("first"))
    return named.join(kept.select("first.row_key"), "row_key", "left_semi").dropDuplicates(["row_key"]).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it; one without words is not taken.

    Of repeated rows, which the stage before removes, each is taken as often as the one taken most.
    """
    taken = mix_sources(_keyed(docs), id_column="row_key").groupBy(F.col("doc_id").alias("row_key")).agg(
        F.max("copies").alias("copies")).where("copies > 0")
    repeated = _keyed(docs).join(taken, "row_key").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens go in sequences of 4096 tokens."""
    return pack_documents(docs)


STAGES = [("toxicity", drop_toxic), ("quality rules", drop_poor), ("near duplicates", drop_near_duplicates),
          ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's table stays in a new folder beside the checkpoints."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
