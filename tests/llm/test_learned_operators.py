"""Operators with trained or vectorised parts: brute force, round trips and held-out accuracy on small rows."""

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplake.llm import language_id, license_scan, main_text, near_duplicates, packing, perplexity

DOCS = "doc_id bigint, text string, lang string, component_id string, language string, family string"
ODD = [(None, "a text without an id", None), (907, None, "en"), (908, "", "en"), (909, " \n\t", None), (910, "Bo", "en"),
       (910, "Bo", "en"), (911, "long " * 30_000, "en"), (912, "12 34 !?", "en")]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, "x", "x", "x") for i, t, lang in rows], DOCS)


def sentences(n, seed, words):
    """Made-up sentences."""
    r = random.Random(seed)
    return [" ".join(r.choice(words) for _ in range(r.randint(8, 60))) + "." for _ in range(n)]


ENGLISH = "the of and to in that was with for this from they have which people water through should house".split()
GERMAN = "der die und nicht mit sich auf für über schön straße werden können zwischen häuser wasser durch".split()


def test_near_duplicates_equal_brute_force(spark):
    r = random.Random(5)
    rows = []
    for family in range(12):
        base = [f"w{r.randint(0, 4000)}" for _ in range(r.choice([3, 12, 80, 200]))]
        for _ in range(9):
            words = [w if r.random() > r.choice([0, 0.02, 0.04]) else f"w{r.randint(0, 4000)}" for w in base]
            rows.append((len(rows) + 1, r.choice([" ", "\n", "  "]).join(words).replace("w1", r.choice("wW") + "1"), "en"))
    rows += ODD
    found = near_duplicates.near_duplicates(documents(spark, rows)).collect()
    assert len(found) == len(rows)

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t, _ in rows if i is not None}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and component[b] < component[a]:
                    component[a], changed = component[b], True
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.component_id, row.n_shingles) == (component[row.doc_id], len(sets[row.doc_id]))
            assert row.kept == (component[row.doc_id] == row.doc_id)
    kept = near_duplicates.keep_one_of_each(documents(spark, rows))
    assert kept.where("doc_id IS NOT NULL").count() == len(set(component.values()))


@pytest.mark.parametrize("percent", [50, 75, 90])
def test_groups_equal_comparison_of_all_pairs(percent):
    random = np.random.default_rng(percent)
    base = random.integers(0, 1 << 60, 60).astype(np.uint64)
    sets = [np.unique(np.where(random.random(60) < random.choice([0.02, 0.1, 0.2]), random.integers(0, 1 << 60, 60).astype(np.uint64), base)
                      )[:random.integers(40, 61)] for _ in range(80)]
    label = list(range(80))
    for a in range(80):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                label = [label[b] if x == label[a] else x for x in label]
    found = near_duplicates.similar_groups(sets, percent)
    assert [[x == y for y in label] for x in label] == (found[:, None] == found).tolist()


@pytest.mark.parametrize("limits", [dict(max_tokens=64, max_segments=5), dict(max_tokens=64, max_loss_tokens=40), dict(max_tokens=64, cut=False)])
def test_packed_pieces_restore_every_text(spark, limits):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i, t, "en") for i, t in enumerate(sentences(60, 1, ENGLISH + GERMAN + ["I'm", "ÎLE", "x\x1cy", "3.14", "á", "ΣΑΣ"]))] + ODD
    pieces = packing.pack_examples(documents(spark, rows), path, **limits).toPandas()
    tokenizer, expected = Tokenizer.from_file(path), {}
    for i, text, _ in rows:
        expected.setdefault(i, []).append(tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
    for i, texts in expected.items():
        mine = pieces[pieces.id.isna() if i is None else pieces.id == i].sort_values("start", kind="stable")
        if len(texts) == 1:
            assert np.concatenate([np.frombuffer(p, "<u4") for p in mine.ids]).tolist() == texts[0]
        assert mine.length.sum() == sum(map(len, texts)) and set(mine.tokens) == set(map(len, texts))
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert (sequence.length.cumsum() - sequence.length).tolist() == sequence.offset.tolist()
        assert sequence.length.sum() <= 64 and len(sequence) <= limits.get("max_segments", 512)
        assert sequence.length[sequence.bears_loss].sum() <= limits.get("max_loss_tokens", 64)


def test_language_of_held_out_texts(spark):
    rows = [(i, t, lang) for lang, words in (("en", ENGLISH), ("de", GERMAN)) for i, t in enumerate(sentences(60, lang, words))]
    model = language_id.train(documents(spark, [*[r for r in rows if r[0] < 40], (1, None, "en"), (2, "no label", None)]))
    found = language_id.identify(documents(spark, [r for r in rows if r[0] >= 40] + ODD), model).collect()
    known = [r for r in found if r.doc_id is not None and r.doc_id < 900]
    assert len(known) == 40 and sum(r.lang == r.lang_pred for r in known) >= 39
    assert {(r.lang_pred, r.score) for r in found if r.doc_id in (907, 908, 909, 912)} == {("und", 0.0)}
    assert all(0 <= r.score <= 1 for r in found)
    assert language_id.train(documents(spark, [])) is None
    assert {r.lang_pred for r in language_id.identify(documents(spark, ODD), None).collect()} == {"und"}


def test_perplexity_tells_noise_from_trusted_prose(spark):
    r = random.Random(2)
    noise = ["".join(r.choice("abcdefghijklmnopqrstuvwxyz#$ ") for _ in range(200)) for _ in range(10)]
    rows = [(i, t, "en") for i, t in enumerate(sentences(80, 3, ENGLISH) + noise)] + ODD
    docs = documents(spark, rows)
    found = perplexity.rate_by_perplexity(docs, docs.where("doc_id < 40").select("doc_id")).collect()
    kept = {x.doc_id for x in found if x.kept}
    assert len(found) == len(rows) and not kept & set(range(80, 90)) and len(kept & set(range(80))) > 60
    assert all(x.perplexity is None and not x.kept for x in found if x.doc_id in (907, 908))
    grams = [int(g) for r in docs.where("doc_id < 40").collect() for g in perplexity._grams(r.text.encode())]
    model = perplexity.train(spark.createDataFrame(list(Counter(grams).items()), "gram bigint, n bigint"))
    start = int(perplexity._grams(b"then")[-1]) >> 8 << 8
    every = spark.range(start, start + 256).selectExpr("id AS gram")
    assert abs(sum(np.exp(x.log_p) for x in perplexity._probabilities(every, model).collect()) - 1) < 1e-6


def test_perplexity_is_the_same_in_small_blocks(spark):
    texts = sentences(60, 8, ENGLISH + GERMAN) + ["a long text " * 90_000]
    docs = documents(spark, [(2**60 + i, t, "en") for i, t in enumerate(texts)] + ODD).repartition(3)
    trusted = docs.where("doc_id % 2 = 0").select("doc_id")

    def rated(**options):
        return sorted((str(r.doc_id), str(r.language), round(r.perplexity or 0, 3), r.kept)
                      for r in perplexity.rate_by_perplexity(docs, trusted, **options).collect())

    whole = rated()
    assert rated(block_bytes=1 << 18) == whole and str(2**60 + 1) in {r[0] for r in whole}


def test_licence_statements(spark):
    lines = sentences(60, 4, ENGLISH)
    rows = [(i, t, "en") for i, t in enumerate(lines)] + ODD
    rows += [(100, f"{lines[0]}\nReleased under the MIT License.", "en"), (101, "Licensed under CC BY-SA 4.0.\nmore", "en"),
             (102, "She renewed her driver's license last week.", "en"), (103, "Use of this material is subject to a license agreement.", "en")]
    found = license_scan.scan_licenses(documents(spark, rows)).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(100, 1, "mit"), (101, 0, "creative-commons"), (103, 0, "unknown")}


def test_wrapped_licence_notices(spark):
    lines = sentences(40, 4, ENGLISH)
    mit = ("Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated\n"
           "documentation files, to deal in the Software without restriction.")
    gpl = ("This program is free software: you can redistribute it\nand/or modify it under the terms of the GNU General\n"
           "Public License as published by the Free Software Foundation.")
    rows = [(i, t, "en") for i, t in enumerate(lines)]
    rows += [(100, f"{lines[0]}\n\n{mit}\n\n{lines[1]}", "en"), (101, gpl, "en"), (102, f"{gpl}\n\nReleased under the MIT License.", "en"),
             (103, "\n".join(lines), "en")]
    found = license_scan.scan_licenses(documents(spark, rows)).collect()
    assert {(r.doc_id, r.paragraph, r.lines, r.family) for r in found} == {
        (100, 2, 3, "mit"), (101, 0, 3, "gpl"), (102, 0, 3, "gpl"), (102, 4, 1, "mit")}


def test_main_text_of_pages(spark):
    # Made-up pages with layouts that training does not generate as such.
    story = [" ".join(sentences(1, i, ENGLISH)) for i in range(5)]
    page = ("<html><head><title>no</title><script>var a='<p>x</p>'</script></head><body><header class='site-header'><a href=/>Our paper</a></header>"
            "<nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav><article class='post'><h1>The  water &amp; the\nhouse</h1>"
            + "".join(f"<p>{s}" for s in story) + "</article><section class='comments'><h3>Comments</h3><p>Ann says: great</p></section>"
            "<footer>&copy; Our paper. All rights reserved.</footer></body></html>")
    rows = [(1, page, "x"), (2, None, "x"), (3, "", "x"), (3, "", "x"), (4, "<nav><a href=/>Home</a></nav>", "x")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, html string, text string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == 5 and texts[2] == texts[3] == ""
    assert texts[1] == " ".join(["The water & the house", *story])


def test_blocks_of_pages_with_broken_markup():
    def texts(page):
        return [b.text for b in main_text.blocks(page)]

    assert texts("<p title=it's>Hello there</p><p>don't</p><p>end</p>") == ["Hello there", "don't", "end"]
    assert texts("<p title = 'a > b' lang=\"x>y\">one</p><p title=\"open>two</p>") == ["one", "two"]
    start = time.monotonic()
    deep = main_text.blocks("<div class=a>x" * 50_000 + "</b>" * 50_000)
    assert len(deep) == 50_000 and time.monotonic() - start < 20


def test_long_pages_are_read_in_small_groups(monkeypatch):
    model = main_text.train(ENGLISH, steps=30)
    pages = ["<article><p>" + "<p>".join(sentences(n, n, ENGLISH)) + "</article>" for n in (1, 3, 700, 40, 5)] + ["", "<p>"]
    whole = main_text._texts(pages, model)
    sizes = []
    padded = main_text._padded
    monkeypatch.setattr(main_text, "_padded", lambda group: sizes.append(len(group) * max(map(len, group))) or padded(group))
    monkeypatch.setattr(main_text, "GROUP_BLOCKS", 100)
    assert main_text._texts(pages, model) == whole and sorted(sizes)[-2] <= 100


def test_empty_tables(spark):
    none = documents(spark, [])
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (near_duplicates.near_duplicates(none), packing.pack_examples(none, path), license_scan.scan_licenses(none),
                   perplexity.rate_by_perplexity(none, none), language_id.keep_identified(none)):
        assert result.count() == 0
    assert main_text.extract_main_text(spark.createDataFrame([], "html string")).count() == 0


def test_copies_teach_a_language_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language_id, "train_network", lambda texts, labels, n: seen.extend(texts))
    rows = [(i, text, "en") for i, text in enumerate(sentences(40, 3, ENGLISH) + ["the same house"] * 60)]
    language_id.train(documents(spark, rows), per_language=400)
    assert len(seen) == len(set(seen)) == 41


def test_reading_long_texts_takes_bounded_memory():
    import tracemalloc

    import numpy as np
    import pyarrow as pa

    from shoplake.llm import language_id

    shapes = {"in_ahead": (24, 256), "u_ahead": (24, 8), "in_behind": (24, 256), "u_behind": (24, 8), "out": (10, 16), "bias": (10,)}
    weights = {name: np.zeros(shape, np.float32) for name, shape in shapes.items()}
    texts = pa.array(["word " * 100_000])
    tracemalloc.start()
    try:
        found = language_id._document_probabilities(texts, weights)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.allclose(found, 0.1) and peak < 40 << 20
