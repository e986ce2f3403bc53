"""Quality rules: counts over each text, and a log-likelihood ratio between trusted text and the whole corpus.

Words and word pairs are hashed into a fixed number of buckets. A bucket's weight is the log ratio of its share in
trusted documents to its share in all documents, both smoothed; a document's score is its mean weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import stored
from shoplake.llm.text import BLANK, hashed, let, runs_of_eight, words

BUCKETS = 1 << 18
SYMBOLS = "[#*$%&|<>]+"


def _repeated_words(tokens: Column) -> Column:
    """Words that lie in a run of eight words which the text holds twice or more."""

    def covered(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))

        def repeated(o: Column) -> Column:
            def same(i: Column, j: Column) -> Column:
                return F.coalesce(F.get(o, i)["run"] == F.get(o, j)["run"], F.lit(False))

            twice = F.filter(o, lambda x, i: same(i, i - 1) | same(i, i + 1))
            places = F.sort_array(F.transform(twice, lambda x: x["at"]))
            start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
            return F.aggregate(places, start, lambda acc, at: F.struct(
                (at + 8).alias("end"), (acc["n"] + at + 8 - F.greatest(acc["end"], at)).alias("n")), lambda acc: acc["n"])

        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(let(ordered, repeated))

    return let(runs_of_eight(hashed(tokens)), covered)


def text_counts(text: Column) -> Column:
    """Counts that the rules need, as one struct; all are 0 for NULL."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{BLANK}]"))
    return let(words(text), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(F.concat_ws("", w)).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(w).cast("bigint").alias("n_repeat_words")))


def _buckets(text: Column) -> Column:
    """Buckets of all words and of all pairs of neighbours."""

    def both(w: Column) -> Column:
        followers = F.slice(w, 2, F.size(w))
        pairs = F.zip_with(F.slice(w, F.lit(1), F.size(followers)), followers, lambda a, b: F.xxhash64(a, b))
        return F.transform(F.concat(w, pairs), lambda h: h.bitwiseAND(F.lit(BUCKETS - 1)).cast("int"))

    return let(hashed(words(text)), both)


def rate_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 least_score: float = -0.08, smoothing: float = 5.0, least_words: int = 20,
                 most_repeated: int = 30, most_trusted: int = 100_000) -> DataFrame:
    """Rate every document; ``trusted`` lists ids of documents that show what is wanted.

    The trusted side is fitted on about ``most_trusted`` of these, chosen by a hash of their ids, or on all if there are
    fewer. This bounds the list that every task gets, so texts are counted where they are read. The corpus side counts
    all documents, and all are rated.

    Returns one row per input row: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed
    (too few words, or more than ``most_repeated`` % of them repeated), kept (passed, and score is at least
    ``least_score``) and score. NULL and empty texts count 0 words and fail; their score is NULL. Without trusted
    documents every weight, and so every score, is the same and below the threshold only if the smoothing makes it
    so. Repeated rows are rated alike. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"))
    wanted = trusted.select(F.col(id_col).alias("doc_id")).where("doc_id IS NOT NULL").distinct()
    chosen = (most_trusted << 20) // max(wanted.count(), most_trusted)
    wanted = wanted.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < chosen).withColumn("wanted", F.lit(1))
    grams = rows.join(F.broadcast(wanted), "doc_id", "left").select("wanted", F.explode(_buckets(F.col("_text"))).alias("bucket"))
    counts = stored(grams.groupBy("bucket").agg(F.count("*").alias("n"), F.count("wanted").alias("good")), "bucket-counts")
    share = counts.agg((F.sum("good") / F.sum("n")).alias("share")).first()["share"] or 0.0
    weight = F.log((F.col("good") + smoothing) / (F.col("n") * F.lit(float(share)) + smoothing))
    weights = counts.select("bucket", weight.alias("weight"))

    key = F.xxhash64("doc_id", "_text").alias("key")
    # The text is left behind before its buckets become rows.
    scored = rows.select(key, _buckets(F.col("_text")).alias("buckets")).select("key", F.explode("buckets").alias("bucket"))
    # There are at most BUCKETS weights, whatever the size of the corpus.
    scores = scored.join(F.broadcast(weights), "bucket").groupBy("key").agg(F.avg("weight").alias("score"))
    base = rows.select("doc_id", key, text_counts(F.col("_text")).alias("c")).select("doc_id", "key", "c.*")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rated = base.join(scores, "key", "left").withColumn("base_failed", failed)
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        F.coalesce(~F.col("base_failed") & (F.col("score") >= least_score), F.lit(False)).alias("kept"), "score")
