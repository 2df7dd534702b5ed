"""From raw documents to packed training sequences.

Each stage takes what its predecessor kept, as a table with the columns of ``documents``;
the last one returns the pieces of the sequences. Stages don't share state, so any of them
can be run again on its stored input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import contamination, fingerprints, packing, repeated_passages, toxicity
from blotter.sources.tables import stored
from blotter.llm.tokens import tokenizer_spec


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not, by a model of the labelled ones."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score(docs, model).where("toxicity < 0.5").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies: the one with the smallest id, ids before none.

    Unlike texts that share an id are in groups of their own, so each stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    kept = fingerprints.simhash_groups(docs).groupBy("component").agg(F.min(row).alias("row")).select(
        F.col("row.doc_id").alias("kept_id"), F.col("row.text_hash").alias("kept_text"))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("kept_id")) & (F.xxhash64("text") == F.col("kept_text"))
    return docs.join(kept.hint("merge"), same, "left_semi").dropDuplicates(["doc_id", "text"])


def drop_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document has already; a document that loses all its words goes."""
    cut = repeated_passages.drop_repeated_passages(docs)
    return cut.where("n_removed < n_words or n_words = 0").withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = contamination.find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where("not contaminated").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay all tokens out in sequences of 4,096."""
    return packing.pack_documents(docs, tokenizer_spec("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table, each stored and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
