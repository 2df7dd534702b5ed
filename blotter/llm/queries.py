"""Training-data jobs over whole tables: each applies one operator and reports digests of its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from . import contamination, fingerprints, licenses, main_text, nearest, packing, periodic_runs, repeated_passages, sharding, token_files, toxicity, url_filter
from .license_texts import PHRASES
from .tokens import tokenizer_spec

# Verdict, host and path; subdomains are included.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words per document before and after removal of passages repeated from earlier documents."""
    kept = repeated_passages.drop_repeated_passages(table(spark, sf_dir, "documents").select("doc_id", "text"))
    line = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \t-\r]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(line, 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    groups = fingerprints.simhash_groups(table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands in a benchmark, and in which items."""
    found = contamination.find_contamination(table(spark, sf_dir, "documents").select("doc_id", "text"), table(spark, sf_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), "contaminated")


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as packed token ids, then list what the files hold of each."""
    path = run_dir(spark, "token_files")
    token_files.write_token_files(table(spark, sf_dir, "documents"), path, tokenizer_spec("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path, with_ids=False).select("doc_id", "start", "n_tokens", "ids_crc32")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every token of every document lies in training sequences of 4,096 tokens."""
    return packing.pack_documents(table(spark, sf_dir, "documents"), tokenizer_spec("word_bpe_49k.json"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by its url's rule, or else by its host's trust and distrust."""
    return url_filter.judge_urls(table(spark, sf_dir, "pages"), URL_RULES)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight shards of near equal bytes that keep equal texts together."""
    return sharding.shard_documents(table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def vector_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = table(spark, sf_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    return main_text.main_text(table(spark, sf_dir, "pages")).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def held_out() -> Column:
    """A fifth of all documents, by their id, whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labels of documents that aren't held out."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = table(spark, sf_dir, "labels").select("doc_id", "toxic").where(~held_out())
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def license_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document names a license, and all licenses whose wording it holds."""
    found = licenses.find_licenses(table(spark, sf_dir, "documents"))
    named = F.filter("spans", lambda span: span["template"].isin(*PHRASES))

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda span: span["label"]))), ",")

    starts = F.transform(named, lambda span: span["first_word"].cast("long"))
    return found.select("doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(named).alias("base_labels"), labels(F.col("spans")).alias("labels"), "score")


def looped_passages(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document, the most repeated one, and digests of all runs and of the text without repeats."""
    def more_repeats(a: Column, b: Column) -> Column:
        order = b["length"] * a["period"] - a["length"] * b["period"]
        return F.when(order != 0, order).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])

    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    best = F.get(F.array_sort("runs", lambda a, b: F.signum(more_repeats(a, b)).cast("int")), F.lit(0))
    return periodic_runs.collapse_runs(docs.select("doc_id", "text")).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"))
