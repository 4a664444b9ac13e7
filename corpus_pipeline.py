"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is
written before the next one starts, so a lost executor never repeats more than one
stage.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm import mixing, near_duplicates, packing, secrets, toxicity
from custlens.llm.common import read, vocabulary_file, word_count, written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str, threshold: float = 0.7) -> DataFrame:
    """Documents that a classifier trained on the folder's labels does not call toxic."""
    model = toxicity.toxicity_model(docs, read(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model, "_score").where(F.col("_score") < threshold).drop("_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles; repeated rows once.

    The ids to keep are written first, so Spark knows their size and sends texts through
    a shuffle only if the ids are many.  Only rows whose id occurs again are compared.
    """
    ids = written(near_duplicates.near_duplicates(docs).groupBy(F.col("doc_id").alias("_id"))
                  .agg(F.max("kept").alias("_kept"), (F.count("*") > 1).alias("_again")).where("_kept").drop("_kept"),
                  "kept-documents", "none")
    once, again = (docs.join(ids.where(rows), F.col("doc_id").eqNullSafe(F.col("_id"))).select(docs.columns)
                   for rows in ("not _again", "_again"))
    return once.unionByName(again.dropDuplicates(["doc_id", "text"]))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with every secret replaced by a placeholder."""
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a mix with source weights 1, 2, 3, repeating, takes them.

    Documents stay whole: the one at a source's budget comes in if more than half of
    it lies before.  Documents without words have nothing to give and go.
    """
    sizes = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    times = written(mixing.mix(sizes, [1, 2, 3]).where("taken > 0")
                    .groupBy(F.col("doc_id").alias("_id"))
                    .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("_times")).where("_times > 0"),
                    "document-times", "none")
    return (docs.join(times, F.col("doc_id").eqNullSafe(F.col("_id")))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_times")))).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's token pieces in sequences of 2048 tokens."""
    return packing.pack_documents(docs, vocabulary_file("byte_bpe_50k.json")).drop("ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
