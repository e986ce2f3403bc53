"""Language identification with a bidirectional gated recurrent network over bytes.

The network labels every byte of a text from what stands before and after it; a document's probabilities are the mean
over its bytes. It is trained in numpy by backpropagation through time on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.hashing import pieces

UNKNOWN = "und"
HIDDEN = 8
WINDOW = 128
# Windows read at once. Their states and labels are a task's largest arrays, and Python keeps that memory for later tasks.
WINDOWS = 1024


def _read(data: np.ndarray, bytes_in: np.ndarray, u: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States after each row of ``data`` (positions x texts), as positions x units x texts.

    ``bytes_in`` holds what every byte adds to the reset gate, the update gate and the candidate state.
    """
    size, rows = u.shape[1], data.astype(np.intp)
    states = np.empty((len(data), size, data.shape[1]), dtype=np.float32)
    given = np.empty((3 * size, data.shape[1]), dtype=np.float32)
    h = np.zeros((size, data.shape[1]), dtype=np.float32)
    for t, row in enumerate(rows):
        np.take(bytes_in, row, axis=1, out=given, mode="clip")
        gates = u[:2 * size] @ h
        gates += given[:2 * size]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        reset, update = gates[:size], gates[size:]
        kept = reset * h
        new = u[2 * size:] @ kept
        new += given[2 * size:]
        np.tanh(new, out=new)
        if trace is not None:
            trace.append((h, reset, update, new, kept))
        change = new - h
        change *= update
        h = np.add(h, change, out=states[t])
    return states


def _back(data: np.ndarray, u: np.ndarray, trace: list, grad: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``bytes_in`` and of ``u``, going back through the steps of ``_read``."""
    size = u.shape[1]
    grad_u, inputs = np.zeros_like(u), np.empty((3 * size, *data.shape), np.float32)
    carry = np.zeros_like(grad[0])
    for t in range(len(data) - 1, -1, -1):
        h, reset, update, new, kept = trace[t]
        g = grad[t] + carry
        g_new = g * update * (1 - new * new)
        g_kept = u[2 * size:].T @ g_new
        # The gates are 0.5 * tanh(a) + 0.5, whose slope is 2 * gate * (1 - gate).
        g_gates = np.vstack([g_kept * h * 2 * reset * (1 - reset), g * (new - h) * 2 * update * (1 - update)])
        grad_u[:2 * size] += g_gates @ h.T
        grad_u[2 * size:] += g_new @ kept.T
        inputs[:2 * size, t], inputs[2 * size:, t] = g_gates, g_new
        carry = g * (1 - update) + g_kept * reset + u[:2 * size].T @ g_gates
    seen = data.ravel()
    return np.stack([np.bincount(seen, row.ravel(), 256) for row in inputs]).astype(np.float32), grad_u


def _labels(data: np.ndarray, weights: dict, traces: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every language at every byte (positions x languages x texts), and the states behind it."""
    states = np.concatenate([_read(data, weights["in_ahead"], weights["u_ahead"], traces[0]),
                             _read(data[::-1], weights["in_behind"], weights["u_behind"], traces[1])[::-1]], axis=1)
    found = weights["out"] @ states
    found += weights["bias"][:, None]
    found -= found.max(axis=1, keepdims=True)
    np.exp(found, out=found)
    found /= found.sum(axis=1, keepdims=True)
    return found, states


def train_network(texts: list[bytes], labels: np.ndarray, languages: int, hidden: int = HIDDEN, steps: int = 250,
                  batch: int = 128, length: int = 64, rate: float = 0.02, seed: int = 7) -> dict:
    """Fit the network to texts of known language; every byte of a text counts as an example of its language."""
    random = np.random.default_rng(seed)
    weights = {name: random.normal(0, scale, shape).astype(np.float32) for name, scale, shape in (
        ("in_ahead", 0.3, (3 * hidden, 256)), ("u_ahead", 0.3, (3 * hidden, hidden)),
        ("in_behind", 0.3, (3 * hidden, 256)), ("u_behind", 0.3, (3 * hidden, hidden)),
        ("out", 0.3, (languages, 2 * hidden)), ("bias", 0.0, (languages,)))}
    mean = {name: np.zeros_like(w) for name, w in weights.items()}
    square = {name: np.zeros_like(w) for name, w in weights.items()}
    by_language = [np.flatnonzero(labels == k) for k in range(languages)]
    for step in range(1, steps + 1):
        wanted = random.integers(0, languages, batch)
        rows = [by_language[k][random.integers(len(by_language[k]))] for k in wanted]
        data = np.zeros((length, batch), dtype=np.uint8)
        filled = np.zeros((length, 1, batch), dtype=np.float32)
        for column, row in enumerate(rows):
            start = random.integers(0, max(1, len(texts[row]) - length + 1))
            part = np.frombuffer(texts[row], np.uint8)[start:start + length]
            data[:len(part), column], filled[:len(part), 0, column] = part, 1
        traces: tuple[list, list] = ([], [])
        wrong, states = _labels(data, weights, traces)
        wrong[:, wanted, np.arange(batch)] -= 1
        wrong *= filled / filled.sum()
        grad_states = weights["out"].T @ wrong
        grads = {"out": np.einsum("tkn,tsn->ks", wrong, states, optimize=True), "bias": wrong.sum(axis=(0, 2))}
        grads["in_ahead"], grads["u_ahead"] = _back(data, weights["u_ahead"], traces[0], grad_states[:, :hidden])
        grads["in_behind"], grads["u_behind"] = _back(data[::-1], weights["u_behind"], traces[1],
                                                      grad_states[::-1, hidden:])
        for name, grad in grads.items():
            mean[name] += 0.1 * (grad - mean[name])
            square[name] += 0.01 * (grad * grad - square[name])
            change = mean[name] / (1 - 0.9 ** step) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)
            weights[name] -= (rate * (1 - step / (steps + 1)) * change).astype(np.float32)
    return weights


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 400,
          excerpt: int = 512) -> dict | None:
    """Train on at most ``per_language`` excerpts of ``excerpt`` characters for each language.

    Rows are picked by a hash of their text, copies count once, and excerpts start anywhere in it. Rows without text or language teach
    nothing; without any usable row there is no model (None).
    """
    order = F.xxhash64(F.col(text_col))
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    rows = rows.select(F.col(lang_col).cast("string").alias("lang"), order.alias("o"), F.substring(
        F.col(text_col), (F.pmod(order, F.greatest(F.length(text_col) - excerpt, F.lit(0)) + 1) + 1).cast("int"),
        F.lit(excerpt)).alias("excerpt")).dropDuplicates(["lang", "o"])
    # An equal part comes from each of eight classes of hashes, so that no task ranks all rows of a language.
    among = Window.partitionBy("lang", F.pmod("o", F.lit(8))).orderBy("o", "excerpt")
    picked = rows.withColumn("n", F.row_number().over(among)).where(F.col("n") <= per_language // 8)
    sample = sorted((r.lang, r.o, r.excerpt) for r in picked.collect())
    if not sample:
        return None
    names = sorted({lang for lang, _, _ in sample})
    labels = np.array([names.index(lang) for lang, _, _ in sample])
    return {"names": names, "weights": train_network([t.encode() for _, _, t in sample], labels, len(names))}


def _document_probabilities(texts: pa.Array, weights: dict) -> np.ndarray:
    """Mean label probabilities over all bytes of each non-empty text, read in windows."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(texts)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[owner] + nth * WINDOW
    lengths = np.minimum(offsets[owner + 1] - starts, WINDOW)
    total = np.zeros((len(texts), len(weights["bias"])))
    place = np.arange(WINDOW)[:, None]
    for s in range(0, len(owner), WINDOWS):
        part = slice(s, s + WINDOWS)
        inside = place < lengths[part]
        windows = data[np.where(inside, starts[part] + place, starts[part])]
        found, _ = _labels(windows, weights)
        if not inside.all():
            found *= inside[:, None]
        np.add.at(total, owner[part], found.sum(axis=0).T)
    return total / np.maximum(sizes, 1)[:, None]


def identify(docs: DataFrame, model: dict | None, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score, the mean probability of that language over the whole text.

    A NULL text and one without any letter get ``und`` and score 0, as does every text when there is no model. Columns
    of those names are replaced; all others pass through.
    """
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    names, weights = model["names"], model["weights"]

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.concatenate([np.zeros((0, len(names))), *(
                _document_probabilities(texts.slice(s, e - s), weights) for s, e in pieces(texts))])
            best = found.argmax(axis=1)
            yield pa.StructArray.from_arrays([
                pa.array([names[k] for k in best], pa.string()),
                pa.array(found[np.arange(len(best)), best].clip(0, 1), pa.float64())], ["lang_pred", "score"])

    label = label.asNondeterministic()  # evaluated once, not once per field
    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_letter", has_letter).withColumn(
        "_found", label(F.when(F.col("_letter"), F.col(text_col)).otherwise(F.lit(""))))
    return found.select(*docs.columns,
                        F.when(F.col("_letter"), F.col("_found.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("_letter"), F.col("_found.score")).otherwise(0.0).alias("score"))


def keep_identified(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least_score: float = 0.5) -> DataFrame:
    """Rows of ``docs`` whose language is recognised with a mean probability of at least ``least_score``.

    The model learns from the labelled rows of ``docs``. Texts without letters and mixed or garbled ones go.
    """
    found = identify(docs.select(*docs.columns), train(docs, text_col, lang_col), text_col)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)).select(*docs.columns)
