"""Quality classifier: perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model counts byte sequences of up to five bytes. A sequence is packed into one integer, so its context, its suffix
and its last byte are plain arithmetic, and counts, contexts and probabilities are tables that are joined by it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.hashing import pieces
from shoplake.llm.tables import bucketed, stored

ORDER = 5
# Bytes of text that are counted and scored together; a longer text is a block of its own.
BLOCK_BYTES = 32 << 20


def _grams(text: bytes) -> np.ndarray:
    """The sequence that ends at each byte; a text starts after zero bytes."""
    data = np.frombuffer(b"\0" * (ORDER - 1) + text, np.uint8).astype(np.int64)
    total = np.zeros(len(text), np.int64)
    for place in range(ORDER):
        total = (total << 8) | data[place:place + len(text)]
    return total


def _deal(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Number the rows of a task and the blocks that they form."""
    block, filled, place = TaskContext.get().partitionId() << 24, 0, 0
    for batch in batches:
        for start, stop in pieces(batch.column(2)):
            part = batch.slice(start, stop - start)
            if filled >= block_bytes:
                block, filled = block + 1, 0
            offsets = np.frombuffer(part.column(2).buffers()[1], np.int32)[part.column(2).offset:]
            filled += int(offsets[len(part)] - offsets[0])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), block)), pa.array(np.arange(place, place + len(part))),
                                              *part.columns], ["block", "place", "doc_id", "language", "text"])
            place += len(part)


def _text_pieces(rows: pa.Table) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """The sequences of each text of a block, in pieces that bound the working arrays."""
    for chunk in rows.combine_chunks().to_batches():
        texts = chunk.column("text")
        for start, stop in pieces(texts):
            yield chunk.slice(start, stop - start), [_grams(text.encode()) for text in texts.slice(start, stop - start).to_pylist()]


def _count(rows: pa.Table, taught: pa.Table) -> pa.Table:
    """Every sequence of a block, and how often the texts to learn from hold it."""
    grams, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for part, found in _text_pieces(rows):
        teaches = np.isin(part.column("place").to_numpy(), taught["taught"].to_numpy())
        # The lowest bit tells both kinds of text apart, so one sort counts them.
        marked, n = np.unique(np.concatenate([(g << 1) | int(t) for g, t in zip(found, teaches)]), return_counts=True)
        grams.append(marked >> 1)
        counts.append(np.where(marked & 1, n, 0))
    every, which = np.unique(np.concatenate(grams), return_inverse=True)
    total = np.bincount(which, np.concatenate(counts), len(every)).astype(np.int64)
    return pa.table({"block": np.full(len(every), rows["block"][0].as_py() if len(rows) else 0), "gram": every, "n": total})


def _score(rows: pa.Table, known: pa.Table) -> pa.Table:
    """Mean surprise per byte of each text of a block; NULL for an empty one."""
    grams, logs = known["gram"].to_numpy(), known["log_p"].to_numpy()
    order = np.argsort(grams)
    grams, logs = grams[order], logs[order].astype(float)
    out = []
    for part, found in _text_pieces(rows):
        surprise = pa.array([-logs[np.searchsorted(grams, g)].mean() if len(g) else None for g in found], pa.float64())
        out.append(pa.table([part.column("doc_id"), part.column("language"), surprise], ["doc_id", "language", "surprise"]))
    return pa.concat_tables(out)


def _low_bytes(gram: Column, n: int) -> Column:
    return gram.bitwiseAND(F.lit((1 << 8 * n) - 1))


def train(counts: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """The model of ``counts`` (gram, n): for each length from one to five, two stored tables.

    The first holds each sequence's discounted count, the second each context's total and what its discounts leave for
    shorter sequences. The longest sequences count occurrences; shorter ones count the different bytes seen before them.
    """
    model = []
    for length in range(ORDER, 0, -1):
        of = counts.agg(*[F.count(F.when(F.col("n") == i, 1)).alias(f"n{i}") for i in range(1, 5)]).first()
        n1, n2, n3, n4 = (max(int(c), 1) for c in of)
        base = n1 / (n1 + 2 * n2)
        discounts = [min(max(i - (i + 1) * base * b / a, 0.1), i - 0.1) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        taken = F.when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])
        contexts = counts.groupBy(F.shiftright("gram", 8).alias("context")).agg(F.sum("n").alias("total"), F.sum(taken).alias("rest"))
        shares = counts.withColumn("context", F.shiftright("gram", 8)).withColumn("kept", F.col("n") - taken)
        model.insert(0, (stored(shares.select("gram", "kept"), "shares"), stored(contexts, "contexts")))
        if length > 1:
            counts = stored(counts.groupBy(_low_bytes(F.col("gram"), length - 1).alias("gram")).agg(F.count("*").alias("n")), "grams")
    return model


def _probabilities(grams: DataFrame, model: list) -> DataFrame:
    """(gram, log_p) for distinct full-length ``grams``; what no longer sequence explains, the next shorter one does."""
    levels = [grams.select(_low_bytes(F.col("gram"), length).alias("gram")).distinct() for length in range(1, ORDER)] + [grams]
    known = None
    for length, (wanted, (shares, contexts)) in enumerate(zip(levels, model), start=1):
        rows = wanted.withColumn("context", F.shiftright("gram", 8)).join(shares, "gram", "left")
        rows = rows.join(contexts, "context", "left")  # a context has at most 256 sequences, and so has a suffix
        if known is None:
            shorter = F.lit(1 / 256)
        else:
            rows = rows.withColumn("suffix", _low_bytes(F.col("gram"), length - 1)).join(
                known.select(F.col("gram").alias("suffix"), F.col("p").alias("shorter")), "suffix")
            shorter = F.col("shorter")
        p = F.when(F.col("total").isNull(), shorter).otherwise(
            (F.coalesce("kept", F.lit(0.0)) + F.col("rest") * shorter) / F.col("total"))
        known = stored(rows.select("gram", p.alias("p")), "probabilities")
    return known.select("gram", F.log("p").alias("log_p"))


def rate_by_perplexity(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", quantile: float = 0.98, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Perplexity per byte of every document, and whether it is ordinary for its language.

    ``trusted`` lists ids of documents that the model learns from. A document is kept if its perplexity is at most the
    ``quantile`` of the trusted documents of its language; where a language has none, all its documents count.

    Returns one row per input row: doc_id, language, perplexity and kept. NULL and empty texts have no perplexity and
    are not kept. A NULL language is a language of its own. Without trusted documents all bytes are equally likely.
    Repeated rows are rated alike. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(lang_col).cast("string").alias("language"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    wanted = trusted.select(F.col(id_col).alias("doc_id")).where("doc_id IS NOT NULL").distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = rows.mapInArrow(lambda batches: _deal(batches, block_bytes),
                            "block bigint, place bigint, doc_id bigint, language string, text string")

    # Texts are dealt into blocks where they are read. Stored by block, they meet their sequences without moving again.
    with bucketed(dealt, "texts", "block", 2 * size // block_bytes + docs.sparkSession.sparkContext.defaultParallelism) as texts:
        taught = texts.select("block", "place", "doc_id").join(wanted, "doc_id", "left_semi").select(
            F.col("block").alias("of"), F.col("place").alias("taught"))
        found = stored(texts.select("block", "place", "text").groupBy("block").cogroup(taught.groupBy("of")).applyInArrow(
            _count, "block bigint, gram bigint, n bigint"), "sequences")
        counts = stored(found.groupBy("gram").agg(F.sum("n").alias("n")), "grams")
        known = _probabilities(counts.select("gram"), train(counts.where("n > 0")))
        given = found.select("block", "gram").join(known.withColumn("log_p", F.col("log_p").cast("float")), "gram")
        scored = stored(texts.groupBy("block").cogroup(given.groupBy("block")).applyInArrow(
            _score, "doc_id bigint, language string, surprise double"), "surprise")

    # Rounded values keep the exact quantile's table of distinct values small.
    value = F.round("surprise", 3)
    is_trusted = scored.join(wanted.withColumn("trusted", F.lit(True)), "doc_id", "left")
    limits = is_trusted.groupBy("language").agg(F.coalesce(
        F.percentile(F.when(F.col("trusted"), value), quantile), F.percentile(value, quantile)).alias("limit"))
    limits = limits.withColumnRenamed("language", "_language")
    out = scored.join(F.broadcast(limits), F.col("language").eqNullSafe(F.col("_language")), "left")
    return out.select("doc_id", "language", F.exp("surprise").alias("perplexity"),
                      F.coalesce(value <= F.col("limit"), F.lit(False)).alias("kept"))
