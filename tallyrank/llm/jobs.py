"""The operators applied to the tables of a folder, each as a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm import bwt_dedup, decontaminate, filter_audit, fm_dedup, mixing, near_dedup, perplexity, personal_data, resampling, token_store, toxicity, wrappers


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over two-word shingles at 80 percent."""
    return near_dedup.near_duplicates(table(spark, tables_dir, "documents"))


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every document's token ids and returns place, length and checksum as read back."""
    return token_store.token_digests(spark, table(spark, tables_dir, "documents"), tokenizer_file())


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's target."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark."""
    return decontaminate.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels; the rest is held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "toxic")
    scores = toxicity.score(docs, labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document, and whether its perplexity fits its language."""
    return perplexity.judge(table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    return personal_data.find_personal_data(table(spark, tables_dir, "documents"))


def repeated_strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 100-byte strings that also start earlier in the corpus."""
    return bwt_dedup.remove_repeated_strings(table(spark, tables_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 50-word passages that an earlier document holds."""
    return fm_dedup.remove_repeated_passages(table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return wrappers.main_text(table(spark, tables_dir, "pages"))


def filter_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order in which they could run."""
    return filter_audit.audit(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their word runs look like the benchmark's."""
    return resampling.resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
