"""Scan for licence statements with a trained paragraph classifier.

A logistic regression over hashed words and word pairs tells licence families from ordinary paragraphs. It is trained
on variations of the families' own notices and on a bounded sample of the corpus. A family is only named if the
paragraph also shares enough text with one of its notices; other licence statements are reported as unknown.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.hashing import PIECE_BYTES, PLACE_VALUES, mix, word_hashes

BUCKETS = 1 << 15
UNKNOWN, NONE = "unknown", "none"
# Typical notices of each licence family; "unknown" holds statements that name no family.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
               "This project is released under the Apache 2.0 license."],
    "mit": ["Released under the MIT License.", "This software is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
            "Distributed under the GPL v2 or later."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
            "Released under the 3-clause BSD License."],
    "creative-commons": ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 4.0.",
                         "This work is licensed under a Creative Commons Attribution 4.0 International License.",
                         "Except where otherwise noted, content is available under CC BY 4.0."],
    "mozilla": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Released under the Mozilla Public License 2.0."],
    "reserved": ["All rights reserved.", "Copyright 2020 The Authors. All rights reserved.",
                 "No part of this publication may be reproduced without the prior written permission of the publisher."],
    UNKNOWN: ["Licensed under the terms in the accompanying file.", "Use of this material is subject to a license agreement.",
              "This software is released under a custom license.", "See the license file for terms of use."],
}
# Ordinary sentences that use the same words.
LOOKALIKES = ["She renewed her driver's license last week.", "The nurse is licensed in three states.",
              "He had a license to sell fireworks.", "Apache helicopters flew over the city.",
              "He studied physics at MIT and worked on the free software movement.", "The general public was invited.",
              "The source of the river lies in the mountains.", "Seats can be reserved in advance.",
              "The permission of the owner is needed to enter.", "The new version was released under great pressure."]

FOUND = pa.schema({"doc_id": pa.int64(), "paragraph": pa.int32(), "lines": pa.int32(), "family": pa.string(),
                   "probability": pa.float64(), "likeness": pa.float64(), "text": pa.string()})


class Statement(NamedTuple):
    """A licence statement: its first line, number of lines, family and text."""

    first: int
    lines: int
    family: str
    probability: float
    likeness: float
    text: str


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and word pair, and the bounds of each text's words."""
    hashes, bounds = word_hashes(texts)
    pairs = np.zeros_like(hashes)
    if len(hashes):
        pairs[:-1] = mix(hashes[:-1] * PLACE_VALUES[0] + hashes[1:] * PLACE_VALUES[1])
        last = bounds[1:][bounds[1:] > bounds[:-1]] - 1
        pairs[last] = hashes[last]  # the last word has no successor
    return np.stack([hashes, pairs], axis=1) % np.uint64(BUCKETS), bounds


def _probabilities(found: np.ndarray, bounds: np.ndarray, model: dict) -> np.ndarray:
    """Probability of every family for texts with these features."""
    sums = np.zeros((len(bounds) - 1, len(model["families"])))
    sizes = np.diff(bounds)
    filled = np.flatnonzero(sizes)
    if len(filled):
        weights = model["weights"][found[:, 0]] + model["weights"][found[:, 1]]
        sums[filled] = np.add.reduceat(weights, bounds[filled], axis=0) / np.sqrt(sizes[filled])[:, None]
    scores = (sums + model["bias"]) / model["temperature"]
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def train(paragraphs: list[str], variations: int = 40, steps: int = 200, seed: int = 11) -> dict:
    """Fit the classifier; ``paragraphs`` is a sample of ordinary text.

    A quarter of the examples is left out to calibrate: the temperature that makes their probabilities likeliest.
    """
    random = np.random.default_rng(seed)
    ordinary = [p for p in paragraphs if not re.search(r"(?i)licen[sc]|copyright|all rights|\bCC BY|\bGPL", p)]
    texts, labels = [*ordinary, *LOOKALIKES * 4], [NONE] * (len(ordinary) + 4 * len(LOOKALIKES))
    for family, notices in NOTICES.items():
        for notice in notices:
            for _ in range(variations):
                words = [w for w in notice.split() if random.random() > 0.08]
                if ordinary and random.random() < 0.4:  # statements often follow other text
                    words = [*random.choice(ordinary).split()[:int(random.integers(1, 12))], *words]
                texts.append(" ".join(words))
                labels.append(family)
    families = [*NOTICES, NONE]
    truth = np.array([families.index(label) for label in labels])
    found, bounds = _features(pa.array(texts, pa.string()))
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    share = 1 / np.sqrt(np.maximum(np.diff(bounds), 1))
    weights, bias = np.zeros((BUCKETS, len(families))), np.zeros(len(families))
    model = {"families": families, "weights": weights, "bias": bias, "temperature": 1.0}
    held_out = random.random(len(texts)) < 0.25
    each = np.where(held_out, 0, 1 / np.bincount(truth, minlength=len(families))[truth])
    used, place = np.unique(found, return_inverse=True)
    place = place.reshape(found.shape)
    squares = np.full((len(used), len(families)), 1e-8)
    for _ in range(steps):
        wrong = _probabilities(found, bounds, model)
        wrong[np.arange(len(texts)), truth] -= 1
        wrong *= (each / len(families))[:, None]
        per_word = (wrong * share[:, None])[owner]
        slope = np.stack([np.bincount(place[:, 0], column, len(used)) + np.bincount(place[:, 1], column, len(used))
                          for column in per_word.T], axis=1) + 1e-6 * weights[used]
        squares += slope * slope
        weights[used] -= 0.3 * slope / np.sqrt(squares)
        bias -= 0.5 * wrong.sum(axis=0)

    def surprise(temperature: float) -> float:
        p = _probabilities(found, bounds, model | {"temperature": temperature})[held_out, truth[held_out]]
        return -np.log(np.maximum(p, 1e-12)).mean()

    model["temperature"] = min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0), key=surprise)
    return model


def _letters(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _likeness(text: str, family: str) -> float:
    """Largest share of a notice's word pairs that the paragraph holds."""
    words = _letters(text)
    pairs = set(zip(words, words[1:]))
    shares = [len(pairs & set(zip(w, w[1:]))) / max(len(w) - 1, 1) for w in map(_letters, NOTICES[family])]
    return max(shares)


def _candidates(text: str, wrapped_lines: int) -> Iterator[tuple[int, int, str]]:
    """(first line, lines, text) of every line, and of every line joined with those that follow without a blank one."""
    lines = text.split("\n")
    for first, line in enumerate(lines):
        yield first, 1, line
        joined = list(takewhile(str.strip, lines[first:first + wrapped_lines]))
        if len(joined) > 1:
            yield first, len(joined), " ".join(joined)


def _judge(texts: list[str], model: dict, least_probability: float, least_likeness: float, most_ordinary: float,
           least_resemblance: float) -> Iterator[tuple[int, str, float, float]]:
    """(place, family, probability, likeness) of the texts that state a licence."""
    families = model["families"]
    found = _probabilities(*_features(pa.array(texts, pa.string())), model)
    for row in np.flatnonzero(found[:, families.index(NONE)] < most_ordinary):
        text = texts[row]
        if max(_likeness(text, family) for family in NOTICES) < least_resemblance:
            continue
        chances = {f: float(p) for f, p in zip(families, found[row]) if f != NONE}
        best = max(chances, key=chances.get)
        likeness = _likeness(text, best)
        confirmed = best != UNKNOWN and chances[best] >= least_probability and likeness >= least_likeness
        yield int(row), best if confirmed else UNKNOWN, chances[best] if confirmed else sum(chances.values()), likeness


def _apart(found: list[Statement]) -> list[Statement]:
    """Statements that share no line. Named lines come first, then the joined lines most like their notice, then the rest."""
    taken: set[int] = set()
    out = []
    for s in sorted(found, key=lambda s: (s.family == UNKNOWN, s.lines > 1, -s.likeness, s.first)):
        covered = range(s.first, s.first + s.lines)
        if taken.isdisjoint(covered):
            taken.update(covered)
            out.append(s)
    return sorted(out)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_probability: float = 0.6,
                  least_likeness: float = 0.5, most_ordinary: float = 0.2, least_resemblance: float = 0.2,
                  wrapped_lines: int = 4, sample: int = 3000, sample_characters: int = 400) -> DataFrame:
    """Every paragraph that states a licence.

    A paragraph is one line, or up to ``wrapped_lines`` lines in a row, since notices are often wrapped. Joined lines
    only count if they name a family and none of them does so alone.

    Returns doc_id, paragraph (its first line, from 0), lines (their number), family, probability, likeness (share of the
    family's closest notice found in the paragraph) and text. The family is ``unknown`` if none reaches
    ``least_probability`` and ``least_likeness``. Paragraphs that are ordinary text with more than ``most_ordinary``
    probability, or that share less than ``least_resemblance`` with every known notice, state no licence.
    The first ``sample_characters`` of at most ``sample`` lines, picked by hash, teach the classifier what ordinary text
    looks like.

    NULL and empty texts have no paragraphs. Repeated rows are each reported, ids may be NULL, and other columns are
    ignored.
    """
    texts = docs.where(F.length(text_col) > 0).select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    lines = texts.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("paragraph", "text")).where(F.length("text") > 0)
    starts = lines.select(F.xxhash64("doc_id", "paragraph").alias("hash"), F.substring("text", 1, sample_characters).alias("text"))
    ordinary = [r.text for r in starts.orderBy("hash", "text").limit(sample).collect()]
    model = docs.sparkSession.sparkContext.broadcast(train(ordinary))
    limits = (least_probability, least_likeness, most_ordinary, least_resemblance)

    def statements(batch: pa.RecordBatch) -> Iterator[tuple[int | None, Statement]]:
        found: dict[int, list[Statement]] = {}
        waiting: list[tuple[int, int, int, str]] = []

        def judge() -> None:
            for place, family, probability, likeness in _judge([w[3] for w in waiting], model.value, *limits):
                row, first, n, text = waiting[place]
                if n == 1 or family != UNKNOWN:
                    found.setdefault(row, []).append(Statement(first, n, family, probability, likeness, text))
            waiting.clear()

        size = 0
        for row, text in enumerate(batch.column(1)):
            for first, n, part in _candidates(text.as_py(), wrapped_lines):
                waiting.append((row, first, n, part))
                size += len(part)
                if size >= PIECE_BYTES:
                    judge()
                    size = 0
        judge()
        for row, these in found.items():
            yield from ((batch.column(0)[row].as_py(), s) for s in _apart(these))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, *statement) for doc_id, statement in statements(batch)]
            yield pa.RecordBatch.from_pylist([dict(zip(FOUND.names, row)) for row in rows], FOUND)

    return texts.mapInArrow(run, "doc_id bigint, paragraph int, lines int, family string, probability double, "
                                 "likeness double, text string")
