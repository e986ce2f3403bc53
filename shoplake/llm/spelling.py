"""Groups spelling variants of words with a bidirectional FM-index.

A word that differs from another by one inserted, deleted or replaced letter shares its left or its right half with it.
So every word is searched twice: one half is matched exactly, then the match is extended across the other half with one
error allowed. A match is an interval of suffix ranks in the text of all words, each between two delimiters; the index
holds the intervals of the text and of its mirror image in step, which lets a match grow in both directions.

The vocabulary is divided among tasks by halves: a word lies in the index of every half by which a search may come, so
each search runs in one task and finds all its matches there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import join_salted, stored

LETTERS = "A-Za-zÀ-ÿ"
# Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 400_000
# Words of one index, on average.
INDEX_WORDS = 20_000
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def lower_ascii(word: str) -> str:
    """``word`` with A-Z in lower case; other letters stay."""
    return word.lower() if word.isascii() else word.translate(_LOWER)


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 6) -> DataFrame:
    """How often each word of at least ``min_length`` letters occurs in all texts: word, n."""
    runs = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def rows(counts: Counter) -> pa.RecordBatch:
        total = Counter()
        for word, n in counts.items():
            total[lower_ascii(word)] += n
        return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(runs.findall(text.as_py() or ""))
                if len(counts) > COUNTED_WORDS:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return docs.select(text_col).mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _ranked_suffixes(text: np.ndarray, letters: int) -> np.ndarray:
    """Starts of the suffixes of ``text``, read as a ring, in their order."""
    width = max(1, int(62 / np.log2(letters + 1)))
    rank = np.zeros(len(text), dtype=np.int64)
    for i in range(min(width, len(text))):
        rank = rank * letters + np.roll(text, -i)
    while True:
        order = np.argsort(rank, kind="stable")
        ordered = rank[order]
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if rank[order[-1]] == len(text) - 1:
            return order
        rank = rank * len(text) + np.roll(rank, -width)
        width *= 2


class _Side:
    """Suffix ranks of a text, and how often each letter stands before the first so many of them."""

    def __init__(self, text: np.ndarray, letters: int):
        self.suffixes = _ranked_suffixes(text, letters)
        self.before = np.zeros((len(text) + 1, letters), dtype=np.int32)
        self.before[np.arange(1, len(text) + 1), text[self.suffixes - 1]] = 1
        np.cumsum(self.before, axis=0, out=self.before)
        self.first = np.concatenate([[0], np.cumsum(self.before[-1])[:-1]])


class WordIndex:
    """Bidirectional FM-index over distinct words."""

    def __init__(self, words: list[str]):
        self.words = words
        points = np.frombuffer("\0".join(["", *words]).encode("utf-32-le"), dtype=np.uint32)
        alphabet, text = np.unique(points, return_inverse=True)  # the delimiter comes first and becomes 0
        self.text, self.letters = text.astype(np.int64), len(alphabet)
        self.starts = np.flatnonzero(self.text == 0) + 1
        self.lengths = np.diff(np.append(self.starts, len(text) + 1)) - 1
        self.sides = _Side(self.text, self.letters), _Side(self.text[::-1].copy(), self.letters)

    def _letter(self, query: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Letter at ``place`` of the searched word; the delimiter at its ends."""
        return self.text[(self.starts[query] + place) % len(self.text)]

    def search(self, queries: np.ndarray, halves: np.ndarray, left_first: bool) -> tuple[np.ndarray, np.ndarray]:
        """Indexed words one error away from the words ``queries`` whose error lies beyond the exact half.

        A word's left half has ``halves`` letters. With ``left_first`` it is matched exactly and extended to the right,
        otherwise the right half is matched and extended to the left. Returns pairs of (place in queries, word).
        """
        near, far = self.sides if left_first else self.sides[::-1]
        step = 1 if left_first else -1
        # The exact half is read from the middle outwards, up to and with its delimiter.
        place = halves - 1 if left_first else halves
        exact = (halves if left_first else self.lengths[queries] - halves) + 1
        rest = self.lengths[queries] + 1 - exact
        lo, other = np.zeros(len(queries), np.int64), np.zeros(len(queries), np.int64)
        size = np.full(len(queries), len(self.text))
        for i in range(exact.max(initial=0)):
            q = np.flatnonzero(i < exact)
            letter = self._letter(queries[q], place[q] - i * step)
            below, above = near.before[lo[q]], near.before[lo[q] + size[q]]
            found = above - below
            at = np.arange(len(q))
            other[q] += found.cumsum(axis=1)[at, letter] - found[at, letter]
            lo[q] = near.first[letter] + below[at, letter]
            size[q] = found[at, letter]
        place = place + step

        # Matches go on in the other direction: first those without, then those with an error.
        wrong = []
        q, lo = np.arange(len(queries)), other
        for i in range(rest.max(initial=0) + 1):
            letter = self._letter(queries[q], place[q] + i * step)
            below, above = far.before[lo], far.before[lo + size]
            found = above - below
            at = np.arange(len(q))
            strange = found.copy()
            strange[at, letter] = 0
            strange[:, 0] = 0
            row, new = np.nonzero(strange)
            starts = far.first[new] + below[row, new]
            wrong.append((q[row], np.full(len(row), i), starts, strange[row, new]))  # a letter more
            more = i < rest[q]
            kept = more[row]
            wrong.append((q[row][kept], np.full(kept.sum(), i + 1), starts[kept], strange[row, new][kept]))  # another letter
            less = more & (letter != self._letter(queries[q], place[q] + (i + 1) * step))  # of equal letters, the last
            wrong.append((q[less], np.full(less.sum(), i + 1), lo[less], size[less]))  # a letter less
            lo, size = (far.first[letter] + below[at, letter])[more], found[at, letter][more]
            q = q[more]
        q, i, lo, size = (np.concatenate(part) for part in zip(*wrong))
        ends = []
        while len(q):
            letter = self._letter(queries[q], place[q] + i * step)
            start, stop = far.before[lo, letter], far.before[lo + size, letter]
            lo, size = far.first[letter] + start, stop - start
            done = (letter == 0) & (size > 0)
            ends.append((q[done], lo[done]))
            left = (letter != 0) & (size > 0)
            q, i, lo, size = q[left], i[left] + 1, lo[left], size[left]
        if not ends:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        q, lo = (np.concatenate(part) for part in zip(*ends))
        # Intervals of whole words hold one suffix; in the mirrored text it starts at the word's right delimiter.
        at = far.suffixes[lo]
        if left_first:
            at = len(self.text) - 1 - at
            word = (np.searchsorted(self.starts, at, side="right") - 1) % len(self.words)
        else:
            word = np.searchsorted(self.starts, at, side="right")
        pairs = np.unique(np.stack([q, word]), axis=1)
        return pairs[0], pairs[1]


def _best_neighbours(part: pa.Table) -> pa.Table:
    """For each searched word of one index how many near words it has there, and the most frequent of them."""
    part = part.sort_by([("word", "ascending"), ("searched", "descending")])
    every = part["word"].to_pylist()
    part = part.take([i for i, word in enumerate(every) if not i or word != every[i - 1]])
    words, counts, left_first = part["word"].to_pylist(), part["n"].to_numpy(), part["left_first"][0].as_py()
    index = WordIndex(words)
    queries = np.flatnonzero(part["searched"].to_numpy())
    halves = index.lengths[queries] // 2
    q, found = index.search(queries, halves, left_first)
    word = queries[q]
    if not left_first:  # words that share the left half, too, are found from there
        new = np.array([not words[v].startswith(words[w][:h]) for w, v, h in zip(word, found, halves[q])], dtype=bool)
        word, found = word[new], found[new]
    order = np.lexsort((found, -counts[found], word))
    word, found = word[order], found[order]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    return pa.table({"word": pa.array([words[w] for w in word[first]], pa.string()),
                     "n_near": pa.array(np.diff(np.append(first, len(word))), pa.int64()),
                     "near": pa.array([words[v] for v in found[first]], pa.string()),
                     "near_n": pa.array(counts[found[first]], pa.int64())})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each word (word, n; no word twice, each of two letters or more) its near words.

    Returns word, n, n_near (how many words are exactly one inserted, deleted or replaced letter away), near (the most
    frequent of them, the first in code-point order among equals) and near_n (its count); NULL if there is none.
    """
    indexes = max(1, 2 * vocabulary.count() // INDEX_WORDS)
    length, left_half = F.length("word"), lambda letters: F.floor(letters / 2).cast("int")
    # A search comes by the half that it matches exactly. The searched word may be a letter shorter or longer.
    by_left = F.array_distinct(F.array(*[left_half(length + d) for d in (-1, 0, 1)]))
    by_right = F.array_distinct(F.array(*[length + d - left_half(length + d) for d in (-1, 0, 1)]))
    left = vocabulary.select("word", "n", F.lit(True).alias("left_first"), F.explode(by_left).alias("_half"))
    right = vocabulary.select("word", "n", F.lit(False).alias("left_first"), F.explode(by_right).alias("_half"))
    part = F.when(F.col("left_first"), F.expr("left(word, _half)")).otherwise(F.expr("right(word, _half)"))
    own = F.when(F.col("left_first"), left_half(length)).otherwise(length - left_half(length))
    parts = left.unionByName(right).select("word", "n", "left_first", (F.col("_half") == own).alias("searched"),
                                           F.pmod(F.xxhash64(part), F.lit(indexes)).alias("_index"))
    found = parts.groupBy("left_first", "_index").applyInArrow(
        _best_neighbours, "word string, n_near bigint, near string, near_n bigint")
    every = vocabulary.select("word", "n", F.lit(0).cast("bigint").alias("n_near"), F.lit(None).cast("string").alias("near"),
                              F.lit(None).cast("bigint").alias("near_n"))
    every = every.unionByName(found.withColumn("n", F.lit(None).cast("bigint")))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))))
    return every.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n"))


def group_variants(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5,
                   ratio: int = 5) -> DataFrame:
    """Map rare spellings to the frequent words that they are variants of.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF in whole texts, with A-Z in lower case, of at least
    ``min_length`` letters and ``min_count`` occurrences. A word's form is its most frequent near word (one letter
    inserted, deleted or replaced; the first in code-point order among equals) if that occurs at least ``ratio`` times
    as often.

    Returns one row per word: word, form (NULL if none), root (where forms lead in the end; the word itself if it has
    no form), n, n_near and form_n. NULL and empty texts have no words, repeated rows count each time, other columns
    are ignored, and an empty table gives an empty one. ``min_length`` and ``ratio`` must be 2 or more.
    """
    vocabulary = stored(count_words(docs, text_col, min_length).where(F.col("n") >= min_count), "vocabulary")
    has_form = F.col("near_n") >= F.col("n") * ratio
    words = stored(near_words(vocabulary).select(
        "word", F.when(has_form, F.col("near")).alias("form"), "n", "n_near",
        F.when(has_form, F.col("near_n")).alias("form_n")), "near-words")
    # Forms are ratio times as frequent each time, so a chain ends soon; each round doubles the steps taken.
    roots = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    steps, most = 1, words.agg(F.max("n")).first()[0] or 0
    while min_count * ratio ** (steps + 1) <= most:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_onward"))
        roots = stored(join_salted(roots, onward, "root", "left").select("word", F.coalesce("_onward", "root").alias("root")), "roots")
        steps *= 2
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
