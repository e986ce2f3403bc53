"""Token files: exact round trips, random access and damage."""

import os
import zlib
from array import array

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm import token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ROWS = [(5, "It's a  test,\n with   odd \t blanks \n"), (1, None), (2, ""), (None, "no id"), (9, "words " * 90_000), (3, " "),
        (3, " "), (-4, "first é語😀 <|endoftext|>x"), *[(100 + i, f"number {i} of many") for i in range(200)]]


@pytest.fixture
def index(spark, tmp_path):
    """Further columns have names that clash with those of results."""
    docs = spark.createDataFrame([(i, t, "x", "x") for i, t in ROWS], "doc_id bigint, text string, path string, ids string")
    return token_files.write_tokens(docs.repartition(4), str(tmp_path), VOCABULARY, end_id=2)


def test_round_trip_in_order_of_ids(index):
    tokenizer, start, expected = Tokenizer.from_file(VOCABULARY), 0, []
    for doc_id, text in sorted(ROWS, key=lambda row: (row[0] is not None, row[0])):
        ids = array("I", [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    read = token_files.read_tokens(token_files.with_starts(index))
    found = read.select("doc_id", "start", "n_tokens", F.crc32("ids")).orderBy("start").collect()
    assert [tuple(row) for row in found] == expected


def test_part_of_the_index_reads_the_same(index):
    whole = {r.doc_id: r.ids for r in token_files.read_tokens(index).collect()}
    part = token_files.read_tokens(index.where("doc_id IN (9, 150)")).collect()
    assert {r.doc_id: r.ids for r in part} == {i: whole[i] for i in (9, 150)}


def test_files_stand_alone_and_reveal_damage(index):
    import zstandard

    path = index.where("doc_id = 9").first().path
    file, content = token_files.TokenFile(path), open(path, "rb").read()
    assert 9 in file.directory["doc_id"].to_pylist() and len(file.stops) > 1
    everything = zstandard.ZstdDecompressor().stream_reader(content, read_across_frames=True).read()
    assert len(everything) == sum(file.directory["n_tokens"].to_pylist()) * file.id_bytes
    # Damage is made up for this test: the stored checksum no longer fits.
    file.sums[0] += 1
    with pytest.raises(ValueError, match="damaged"):
        file.read(0, 1)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    index = token_files.write_tokens(docs, str(tmp_path), VOCABULARY, end_id=2)
    assert token_files.read_tokens(token_files.with_starts(index)).isEmpty()
