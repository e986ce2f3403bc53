"""The document manifest against a plain Python version."""

import hashlib
from collections import defaultdict

from shoplake.llm import merkle

DOCS = "doc_id bigint, source string, lang string, n_chars bigint, text string, leaf string, root int, copy string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree(nodes):
    """The last node and each first node's proof, as pairs of texts on its left and right."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                step = "".join(nodes[run[0]:i]), "".join(nodes[i + 1:run[-1] + 1])
                for first in members[i]:
                    proofs[first].append(step)
        nodes, members = [digest(*[nodes[i] for i in run]) for run in runs], [[m for i in run for m in members[i]] for run in runs]
    return nodes[0], proofs


def expected(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[1]].append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    found = {s: tree([leaf(r) for r in sorted(by_source[s], key=lambda r: (r[0] is not None, r[0], leaf(r)))]) for s in sources}
    root, above = tree([found[s][0] for s in sources])
    out = []
    for s, top in zip(sources, above):
        ordered = sorted(by_source[s], key=lambda r: (r[0] is not None, r[0], leaf(r)))
        out += [(s, r[0], leaf(r), found[s][0], root, proof + top) for r, proof in zip(ordered, found[s][1])]
    return out


def table(spark, rows):
    """Further columns have names that clash with those of results."""
    return spark.createDataFrame([(*row, "x", 1, "x") for row in rows], DOCS)


def as_tuples(frame):
    return [(r.source, r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in frame.collect()]


ROWS = [(i, "big", "en", i, f"text {i}") for i in range(300)] + [(i, f"s{i}", None, 1, "ü") for i in range(1000, 1020)] + [
    (1, None, "de", 0, None), (2, None, None, None, ""), (None, "big", "en", 5, "no id"), (7, "big", "en", 7, "text 7"),
    (7, "big", "fr", 7, "another text"), (5000, "", "en", 1, "long " * 50_000), (5001, "ä", "en", 1, "A")]


def test_proofs_match_plain_python(spark):
    docs = table(spark, ROWS)
    proven = merkle.verify(merkle.build_manifest(docs), docs)
    assert proven.where("NOT verified OR folded_root <> root").isEmpty()
    assert sorted(map(repr, as_tuples(proven))) == sorted(map(repr, expected(ROWS)))


def test_changes_are_found_wherever_they_are(spark):
    manifest = merkle.build_manifest(table(spark, ROWS))
    changed = [(3, "big", "en", 3, "Text 3"), (299, "big", "en", 299, "text 299"), (5001, "ä", "en", 2, "A"),
               (1000, "s1000", None, 1, "ü"), (12345, "big", "en", 1, "new"), (1, "new source", "en", 1, "new")]
    found = {(r.source, r.doc_id): (r.verified, r.leaf is None) for r in merkle.verify(manifest, table(spark, changed)).collect()}
    assert found == {("big", 3): (False, False), ("big", 299): (True, False), ("ä", 5001): (False, False),
                     ("s1000", 1000): (True, False), ("big", 12345): (False, True), ("new source", 1): (False, True)}


def test_small_and_empty_tables(spark):
    one = table(spark, ROWS[:1])
    (row,) = merkle.verify(merkle.build_manifest(one), one).collect()
    assert (row.leaf, row.subroot, row.root, row.proof, row.verified) == (leaf(ROWS[0]),) * 3 + ([], True)
    none = table(spark, [])
    manifest = merkle.build_manifest(none)
    assert manifest.root is None and merkle.verify(manifest, none).isEmpty()
    assert [r.verified for r in merkle.verify(manifest, one).collect()] == [False]
