"""The operators over stored tables: functions of (spark, folder with <table>.parquet)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (decontamination, language_id, license_scan, line_templates, main_text, merkle, near_duplicates,
                          packing, perplexity, pseudonyms, quality_ratio, token_files)
from shoplake.session import fresh_work_dir

# Folder that holds the package.
PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """A stored table. In local mode, Python workers also learn here where this package lies."""
    if spark.sparkContext.master.startswith("local["):
        spark.sparkContext.environment.setdefault("PYTHONPATH", PACKAGE_ROOT)
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def word_vocabulary() -> str:
    """Path of the word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def find_benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of it that was found."""
    return decontamination.find_contamination(table(spark, location, "documents"), table(spark, location, "benchmark"))


def drop_recurring_lines(spark: SparkSession, location: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(table(spark, location, "documents"))


def trusted_documents(spark: SparkSession, location: str) -> DataFrame:
    """Ids of documents labelled good and not toxic."""
    return table(spark, location, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def replace_personal_values(spark: SparkSession, location: str) -> DataFrame:
    """Every document with pseudonyms in place of personal values; PSEUDONYM_KEY holds the secret key."""
    key = os.environ.get("PSEUDONYM_KEY", "shoplake")
    return pseudonyms.replace_personal_values(table(spark, location, "documents"), key)


def rate_quality(spark: SparkSession, location: str) -> DataFrame:
    """Counts, rules and log-likelihood ratio of every document."""
    return quality_ratio.rate_quality(table(spark, location, "documents"), trusted_documents(spark, location))


def extract_main_text(spark: SparkSession, location: str) -> DataFrame:
    """The article of every web page and its length."""
    pages = main_text.extract_main_text(table(spark, location, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def scan_licenses(spark: SparkSession, location: str) -> DataFrame:
    """Every paragraph of the documents that states a licence."""
    return license_scan.scan_licenses(table(spark, location, "documents"))


def rate_by_perplexity(spark: SparkSession, location: str) -> DataFrame:
    """Perplexity of every document under a model of the trusted ones."""
    return perplexity.rate_by_perplexity(table(spark, location, "documents"), trusted_documents(spark, location))


def group_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Component of near-duplicates of every document, at 75 % similarity of five-word shingles."""
    return near_duplicates.near_duplicates(table(spark, location, "documents"))


def identify_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = table(spark, location, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language_id.train(docs.where("NOT held_out"))
    return language_id.identify(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def pack_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document's tokens in sequences of at most 2048, with a checksum of each piece's ids."""
    # Every text has at least one token, so no sequence is closed for its number of segments.
    pieces = packing.pack_examples(table(spark, location, "documents"), word_vocabulary(), max_tokens=2048, max_segments=2048)
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         F.col("tokens").alias("doc_tokens"), "sequence_id", "offset")


def store_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Write every document's tokens to seekable files and read them back: place, number and checksum of its ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = fresh_work_dir(spark, "llm-token-files")
    index = token_files.write_tokens(table(spark, location, "documents"), folder, vocabulary, end_id=2)
    read = token_files.read_tokens(token_files.with_starts(index))
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def verify_documents(docs: DataFrame, current: DataFrame) -> DataFrame:
    """Build the manifest of ``docs`` and check the documents as they are now against it."""
    found = merkle.verify(merkle.build_manifest(docs), current)
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                        "verified")
