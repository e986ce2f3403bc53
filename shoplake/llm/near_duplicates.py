"""Near-duplicate documents through a Hamming join of b-bit MinHash signatures.

Every distinct text gets 64 MinHash values of 16 bits. The signature is split into 16 chunks of four values. Two
signatures that differ in at most 31 values have, by the pigeonhole principle, a chunk with at most one difference, so
indexing each chunk four times, each time without one of its values, brings every such pair together. Texts at a
Jaccard similarity of 0.75 differ in 16 values on average; the chance that such a pair shares no index key is below
one in a hundred million.

Pairs are never listed. Every signature is first compared with one other only, the first text of the keys that it shares.
That settles most of a large family at once; afterwards only keys that still bring separate groups together are compared
in full, and only links between such groups are kept. The groups are fetched with their texts, and within a group the
full shingle sets decide which texts belong together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.components import connected_components
from shoplake.llm.hashing import mix, pieces, shingle_hashes, word_hashes
from shoplake.llm.tables import join_lookup, join_salted, stored

VALUES, CHUNK = 64, 4
MOST_DIFFERENCES = 2 * (VALUES // CHUNK) - 1
# A large group is compared block by block. Blocks grow with the square root of the group, from the first size up to
# the second, which bounds a task's memory: signatures of an index key, and shingles of a group's texts.
KEY_BLOCKS = (64, 16_384)
GROUP_BLOCKS = (10_000, 4_000_000)
# Fingerprints are taken while every core runs a Python process, so their working arrays are kept small.
FINGERPRINT_BYTES = 1 << 18

_factors = np.random.default_rng(75).integers(1, 1 << 63, VALUES, dtype=np.uint64) | np.uint64(1)


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(VALUES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 4096):
        part = shingles[start:start + 4096]
        for i, factor in enumerate(_factors):
            least[i] = min(least[i], ((part ^ factor) * factor).min())
    return (mix(least) & np.uint64(0xFFFF)).astype(np.uint16)


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for start, stop in pieces(texts, FINGERPRINT_BYTES):
                hashes, bounds = word_hashes(texts.slice(start, stop - start))
                keys, sizes, signatures = [], [], []
                for s, e in zip(bounds[:-1], bounds[1:]):
                    shingles = shingle_hashes(hashes[s:e], words)
                    keys.append(hashlib.blake2b(hashes[s:e].tobytes(), digest_size=16).digest())
                    sizes.append(len(shingles))
                    signatures.append(_signature(shingles).tobytes() if len(shingles) else None)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(start, stop - start), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()),
                     pa.array(signatures, pa.binary())], ["doc_id", "text_key", "n_shingles", "signature"])

    return run


def _index_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text, chunk and value left out of the chunk."""
    chunks = VALUES // CHUNK
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(len(ids), chunks, CHUNK)
        for left_out in range(CHUNK):
            kept = np.delete(values, left_out, axis=2).astype(np.uint64)
            packed = kept[:, :, 0] | (kept[:, :, 1] << np.uint64(16)) | (kept[:, :, 2] << np.uint64(32))
            place = np.arange(chunks, dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(left_out)
            keys = packed | (place << np.uint64(48))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64).ravel()), pa.array(np.repeat(ids, chunks))],
                                             ["key", "node"])


def _runs(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Rows of each run of equal ``keys`` in sorted input; only one run and one batch are held at a time."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        values = frame[keys].to_numpy()
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        bounds = [0, *cuts, len(frame)]
        if held and (held[-1][keys].to_numpy()[-1] != values[0]).any():
            yield pd.concat(held)
            held = []
        for s, e in zip(bounds[:-2], bounds[1:-1]):
            held.append(frame.iloc[s:e])
            yield pd.concat(held) if len(held) > 1 else held[0]
            held = []
        held.append(frame.iloc[bounds[-2]:])
    if held:
        yield pd.concat(held)


def _chain(members: np.ndarray) -> list[tuple[int, int]]:
    """Links that join ``members`` without giving any of them more than two."""
    members = np.sort(members)
    return list(zip(members[:-1].tolist(), members[1:].tolist()))


def _signatures(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint16).reshape(len(column), VALUES)


def _near_first(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Those rows (node, first) whose two signatures lie within the allowed distance."""
    for frame in frames:
        if len(frame):
            near = (_signatures(frame["signature"]) != _signatures(frame["first_signature"])).sum(axis=1) <= MOST_DIFFERENCES
            yield frame.loc[near, ["node", "first"]].rename(columns={"node": "a", "first": "b"})


def _near_signatures(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between the known groups of each key that hold signatures within the allowed distance."""
    found: list[tuple[int, int]] = []
    for run in _runs(frames, ["key", "low", "high"]):
        groups, values = run["group"].to_numpy(), _signatures(run["signature"])
        waiting = np.arange(len(groups))
        while len(waiting) > 1:
            reached_all, frontier, waiting = [waiting[0]], [waiting[0]], waiting[1:]
            while frontier and len(waiting):
                near = (values[waiting] != values[frontier.pop()]).sum(axis=1) <= MOST_DIFFERENCES
                reached, waiting = waiting[near], waiting[~near]
                reached_all.extend(reached)
                frontier.extend(reached)
            found.extend(_chain(np.unique(groups[reached_all])))
        if len(found) > 50_000:
            yield pd.DataFrame(found, columns=["a", "b"])
            found = []
    yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenated ranges start..start+length."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Label of each set's component under "100 * intersection >= percent * union".

    A set is compared with all others through an index of shingles. Comparing starts with the most typical sets,
    which join most of a family at once; afterwards only sets outside the family of the first one still need it,
    since a link inside one component changes nothing.
    """
    n = len(sets)
    label = np.arange(n)
    size = np.array([len(s) for s in sets])
    if n < 2:
        return label
    owner = np.repeat(np.arange(n), size)
    everything = np.concatenate(sets)
    order = np.argsort(everything, kind="stable")
    ordered = everything[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    lengths = np.diff(np.append(starts, len(ordered)))
    term = np.empty(len(ordered), np.int64)
    term[order] = np.repeat(np.arange(len(starts)), lengths)
    holders = owner[order]
    first = np.concatenate([[0], np.cumsum(size)])
    common = np.bincount(owner, weights=lengths[term] > 1, minlength=n).astype(np.int64)
    # At best, a partner consists of the set's common shingles and is no smaller than the smallest set.
    possible = 100 * common >= percent * (size + np.maximum(common, size.min()) - common)

    def compare(i: int) -> None:
        terms = term[first[i]:first[i + 1]]
        shared = np.bincount(holders[_positions(starts[terms], lengths[terms])], minlength=n)
        linked = np.unique(label[100 * shared >= percent * (size[i] + size - shared)])
        if len(linked) > 1:
            label[np.isin(label, linked)] = linked[0]

    waiting = []
    alone = np.ones(n, dtype=bool)
    for i in np.argsort(size - common, kind="stable"):
        if possible[i]:
            if alone[i]:
                compare(i)
                alone[label == label[i]] = False
            else:
                waiting.append(i)
    for i in waiting:
        if label[i] != label[waiting[0]]:
            compare(i)
    return label


def _similar_texts(words: int, percent: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _runs(frames, ["component", "low", "high"]):
            group = group.drop_duplicates("node")
            texts, nodes, sets = pa.array(group["text"], pa.string()), group["node"].to_numpy(), []
            for start, stop in pieces(texts):
                hashes, bounds = word_hashes(texts.slice(start, stop - start))
                sets += [shingle_hashes(hashes[s:e], words) for s, e in zip(bounds[:-1], bounds[1:])]
            label = similar_groups(sets, percent)
            links = [link for one in np.unique(label) for link in _chain(nodes[label == one])]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def _in_blocks(members: DataFrame, size: F.Column, limits: tuple[int, int]) -> DataFrame:
    """Repeat the members of a large group so that every two of its blocks meet under one (low, high)."""
    blocks = F.ceil(F.greatest(F.sqrt(size / limits[0]), size / limits[1]))
    last = F.col("_blocks") - 1
    members = members.withColumn("_blocks", blocks.cast("bigint"))
    members = members.withColumn("_own", F.pmod(F.xxhash64("node"), "_blocks"))
    others = F.when(last == 0, F.array(F.lit(0).cast("bigint"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("bigint"), last), F.col("_own")))
    members = members.withColumn("_other", F.explode(others))
    return (members.withColumn("low", F.least("_own", "_other")).withColumn("high", F.greatest("_own", "_other"))
            .drop("_blocks", "_own", "_other"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 75) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are at least ``percent`` % similar.

    Returns one row per input row: doc_id, n_shingles, component_id (smallest id reachable through links) and kept
    (whether the document is that smallest one). Texts are compared without regard to the case of A-Z and to white
    space. A text shorter than ``words`` words counts as one shingle. NULL, empty and blank texts have no shingles and
    are linked with nothing, not even with each other. A row without an id takes part in no link; its component_id is
    NULL and it is kept. Rows that repeat an id and its text are kept alike. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    prints = stored(rows.mapInArrow(
        _fingerprints(words), "doc_id bigint, text_key binary, n_shingles bigint, signature binary"), "fingerprints")
    texts = stored(prints.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("text_key").agg(
        F.min("doc_id").alias("node"), F.first("signature").alias("signature"),
        F.first("n_shingles").alias("n_shingles")), "texts")

    # Texts with the same signature need one place in the index; the others are linked to it.
    alike = texts.groupBy("signature").agg(F.min("node").alias("leader"))
    leaders = stored(alike.select(F.col("leader").alias("node"), "signature"), "leaders")
    same = join_salted(texts.select("node", "signature"), alike, "signature").where("node <> leader").select(
        F.col("node").alias("a"), F.col("leader").alias("b"))

    keys = leaders.mapInArrow(_index_keys, "key bigint, node bigint")
    # Keys that hold the same texts need one look only; the sum of hashes tells sets of texts apart.
    met = keys.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("first"),
                                  F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("members"))
    chosen = met.where("n > 1").groupBy("n", "members").agg(F.min(F.struct("key", "first")).alias("k")).select("k.*", "n")
    members = stored(join_lookup(keys, stored(chosen, "index-keys"), "key"), "key-members")

    first = members.groupBy("node").agg(F.min("first").alias("first")).where("node <> first").join(leaders, "node")
    first = join_salted(first, leaders.select(F.col("node").alias("first"), F.col("signature").alias("first_signature")), "first")
    first = stored(first.mapInPandas(_near_first, "a bigint, b bigint"), "first-links")
    known = connected_components(first)
    members = members.join(known, "node", "left").select("key", "n", "node", F.coalesce("component", "node").alias("group"))
    apart = members.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high").select("key")
    members = join_salted(join_salted(members, apart, "key"), leaders, "node")
    members = _in_blocks(members, F.col("n"), KEY_BLOCKS).select("key", "low", "high", "group", "signature")
    near = (members.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
            .mapInPandas(_near_signatures, "a bigint, b bigint"))

    groups = connected_components(same.unionByName(first).unionByName(near))
    weights = groups.join(texts.select("node", "n_shingles"), "node")
    total = weights.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    groups = stored(join_salted(groups, total, "component"), "groups")
    members = join_lookup(rows.withColumnRenamed("doc_id", "node"), groups, "node")
    members = _in_blocks(members, F.col("total"), GROUP_BLOCKS)
    links = (members.select("component", "low", "high", "node", "text").repartition("component", "low", "high")
             .sortWithinPartitions("component", "low", "high")
             .mapInPandas(_similar_texts(words, percent), "a bigint, b bigint"))

    found = connected_components(links)
    of_text = texts.select("text_key", "node").join(found, "node", "left").select(
        "text_key", F.coalesce("component", "node").alias("component"))
    out = join_salted(prints.select("doc_id", "n_shingles", "text_key"), of_text, "text_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id.

    Rows that repeat both an id and its text count as copies, so one of them stays. Rows without an id stay.
    """
    found = near_duplicates(docs, id_col, text_col, **options)
    gone = found.where("NOT kept").select(F.col("doc_id").alias("_gone")).distinct()
    left = docs.join(gone, docs[id_col] == F.col("_gone"), "left_anti")
    return left.where(F.col(id_col).isNotNull()).dropDuplicates([id_col, text_col]).unionByName(
        left.where(F.col(id_col).isNull()))
