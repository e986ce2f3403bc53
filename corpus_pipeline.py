"""Turns raw documents into packed training sequences, stage by stage.

Each stage is a function of (spark, docs, location) whose result is stored before the next stage reads it. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.llm import decontamination, language_id, line_templates, near_duplicates, packing
from shoplake.llm.queries import table, word_vocabulary
from shoplake.llm.tables import stored


def identify_language(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep documents whose language is recognised."""
    return language_id.keep_identified(docs)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Remove lines that recur across documents, and documents of which nothing is left."""
    cleaned = line_templates.drop_recurring_lines(docs)
    return cleaned.where("dropped_lines = 0 OR trim(text) <> ''").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, location, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 2048 tokens."""
    return packing.pack_examples(docs, word_vocabulary())


STAGES = [
    ("language", identify_language),
    ("lines", drop_recurring_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmarks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply every stage to the documents of ``location`` and return the packed pieces."""
    docs = table(spark, location, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
