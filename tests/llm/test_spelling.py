"""Spelling variants against brute force."""

import random
import re
from collections import Counter

import numpy as np

from shoplake.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1:] == b[i + 1:] or a[i + 1:] == b[i:] or a[i:] == b[i + 1:]


def random_words(seed, n, letters, longest):
    pick = random.Random(seed)
    return sorted({"".join(pick.choice(letters) for _ in range(pick.randint(2, longest))) for _ in range(n)})


def test_index_finds_every_near_word_once():
    for seed, n in enumerate([1, 2, 3, 40, 300]):
        words = random_words(seed, n, "abé", 8)
        index, every = spelling.WordIndex(words), np.arange(len(words))
        for left_first in (True, False):
            a, b = index.search(every, index.lengths // 2, left_first)
            half = [w[:len(w) // 2] if left_first else w[len(w) // 2:] for w in words]
            assert sorted(zip(a.tolist(), b.tolist())) == [
                (i, j) for i, w in enumerate(words) for j, v in enumerate(words)
                if near(w, v) and (v.startswith(half[i]) if left_first else v.endswith(half[i]))]


def expected(texts, min_length, min_count, ratio):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    around = {w: sorted((v for v in counts if near(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= ratio * counts[w] else None for w, v in around.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(around[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "INDEX_WORDS", 50)  # many small indexes
    pick, words = random.Random(3), random_words(9, 300, "abcÉ", 9)
    texts = [" ".join(pick.choices(words, [1 / (i + 1) ** 1.3 for i in range(len(words))], k=800)) for _ in range(15)]
    chain = "abcdefgh " * 3 + "abcdefghi " * 6 + "abcdefghij " * 12 + "abcdefghijk " * 24 + "abcdefghijkl " * 48
    texts += [None, "", " \n", "Word1word,wOrd", "x" * 100_000, "x" * 100_000, chain, chain, texts[0]]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    found = spelling.group_variants(docs, min_length=3, min_count=2, ratio=2).collect()
    assert len({r.word for r in found}) == len(found)
    assert set(map(tuple, found)) == expected(texts, 3, 2, 2)
    assert spelling.group_variants(docs.where("false")).isEmpty()
