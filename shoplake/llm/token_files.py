"""Token ids of documents in seekable files of independent zstandard frames.

A file follows the public seekable format of zstandard, so any zstandard tool can decompress it as a whole:

    frame, frame, ...       token ids, little-endian, 2 bytes each if the vocabulary allows, otherwise 4
    skippable frame         directory: Arrow table of the documents' ids and token counts, in file order
    skippable frame         seek table: per frame its compressed and decompressed size and a checksum

A reader starts at the end, learns from the seek table where each frame lies, and decompresses only those that hold the
documents it wants. Files are written in ascending order of ids, each by one task.
"""

from __future__ import annotations

import os
import struct
import uuid
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.tables import stored

FRAME_BYTES = 1 << 17
CACHED_PIECES = 500_000
SKIPPABLE, SEEK_TABLE, SEEK_FOOTER = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
ENTRY, FOOTER = struct.Struct("<III"), struct.Struct("<IBI")
INDEX = "doc_id bigint, path string, file bigint, place bigint, n_tokens bigint"


def _filesystem(uri: str) -> tuple[pa.fs.FileSystem, str]:
    """File system and path of ``uri``; Spark's name for S3 differs from Arrow's."""
    return pa.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class PieceTokens:
    """Token ids of texts under a byte-level vocabulary, found piece by piece and remembered.

    Such vocabularies never join a blank to what stands before it, so texts can be cut before each blank.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.pieces: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _learn(self, new: set[str]) -> None:
        """Find the ids of pieces: those not seen lately in one call, where tokens' lengths tell where a piece ends."""
        pieces, older = self.pieces, self.older
        ended, unknown = [], set()
        for piece in new:
            # Letters and the punctuation behind them never share a token.
            word = piece.rstrip(".,;:!?")
            if word != piece and word.isalpha():
                ended.append((piece, word))
                piece = word
            if piece not in pieces:
                if piece in older:
                    pieces[piece] = older[piece]
                else:
                    unknown.add(piece)
        unknown = list(unknown)
        ids = self._encode(" " + " ".join(unknown)) if unknown else b""
        reached = np.cumsum(self.n_bytes[np.frombuffer(ids, "<u4")])
        ends = np.cumsum([len(piece.encode()) + 1 for piece in unknown])
        cuts = ((np.searchsorted(reached, ends) + 1) * 4).tolist()
        pieces.update((piece, ids[a:b]) for piece, a, b in zip(unknown, [0, *cuts], cuts))
        for piece, word in ended:
            mark = piece[len(word):]
            if mark not in self.marks:
                self.marks[mark] = self._encode(mark)
            pieces[piece] = pieces[word] + self.marks[mark]

    def __call__(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        first, *rest = text.split(" ")
        if len(self.pieces) > CACHED_PIECES:
            self.pieces, self.older, self.marks = {}, self.pieces, {}
        new = set(rest).difference(self.pieces)
        # Blanks next to other white space may belong to longer runs, which only the whole text shows.
        if any(not piece or piece[0].isspace() or piece[-1].isspace() for piece in new):
            return self._encode(text)
        if new:
            self._learn(new)
        return (self._encode(first) if first else b"") + b"".join(map(self.pieces.__getitem__, rest))


@cache
def piece_tokens(tokenizer_json: str) -> PieceTokens:
    """One instance per Python process, so that later tasks find the pieces of earlier ones."""
    return PieceTokens(tokenizer_json)


class TokenFileWriter:
    """Writes one file; it is complete once ``close`` returns."""

    def __init__(self, uri: str, id_bytes: int):
        import xxhash
        import zstandard

        self.checksum, self.compress = xxhash.xxh64_intdigest, zstandard.ZstdCompressor(level=1).compress
        files, path = _filesystem(uri)
        files.create_dir(os.path.dirname(path), recursive=True)
        self.out, self.dtype = files.open_output_stream(path, compression=None), f"<u{id_bytes}"
        self.waiting, self.frames, self.ids, self.counts = bytearray(), [], [], []

    def _frame(self, data: bytes) -> None:
        packed = self.compress(data)
        self.out.write(packed)
        self.frames.append((len(packed), len(data), self.checksum(data) & 0xFFFFFFFF))

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append a document, its ids being unsigned 32-bit integers."""
        self.waiting += np.frombuffer(ids, "<u4").astype(self.dtype).tobytes()
        self.ids.append(doc_id)
        self.counts.append(len(ids) // 4)
        full = len(self.waiting) - len(self.waiting) % FRAME_BYTES
        for start in range(0, full, FRAME_BYTES):
            self._frame(bytes(self.waiting[start:start + FRAME_BYTES]))
        del self.waiting[:full]

    def close(self) -> None:
        if self.waiting:
            self._frame(bytes(self.waiting))
        directory = pa.table({"doc_id": pa.array(self.ids, pa.int64()), "n_tokens": pa.array(self.counts, pa.int64())})
        directory = directory.replace_schema_metadata({"id_bytes": self.dtype[2:]})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, directory.schema) as stream:
            stream.write_table(directory)
        data = self.compress(sink.getvalue())
        self.out.write(struct.pack("<II", SKIPPABLE, len(data)) + data)
        self.frames.append((len(data) + 8, 0, self.checksum(data) & 0xFFFFFFFF))
        table = b"".join(ENTRY.pack(*frame) for frame in self.frames) + FOOTER.pack(len(self.frames), 0x80, SEEK_FOOTER)
        self.out.write(struct.pack("<II", SEEK_TABLE, len(table)) + table)
        self.out.close()


class TokenFile:
    """Random access to a file's documents. A frame that doesn't match its checksum raises ValueError."""

    def __init__(self, uri: str):
        import xxhash
        import zstandard

        self.checksum, self.decompress = xxhash.xxh64_intdigest, zstandard.ZstdDecompressor().decompress
        files, path = _filesystem(uri)
        self.uri, self.source = uri, files.open_input_file(path)
        size = self.source.size()
        n, _, magic = FOOTER.unpack(self.source.read_at(FOOTER.size, size - FOOTER.size))
        if magic != SEEK_FOOTER:
            raise ValueError(f"{uri} has no seek table")
        entries = self.source.read_at(n * ENTRY.size, size - FOOTER.size - n * ENTRY.size)
        self.sizes, content, self.sums = (np.array(column, np.int64) for column in zip(*ENTRY.iter_unpack(entries)))
        self.offsets = np.cumsum(self.sizes) - self.sizes
        self.stops = np.cumsum(content[:-1])
        data = self._checked(n - 1, self.source.read_at(int(self.sizes[-1]) - 8, int(self.offsets[-1]) + 8))
        self.directory = pa.ipc.open_stream(self.decompress(data)).read_all()
        self.id_bytes = int(self.directory.schema.metadata[b"id_bytes"])
        self.frame, self.content = -1, b""

    def _checked(self, frame: int, data: bytes) -> bytes:
        if self.checksum(data) & 0xFFFFFFFF != self.sums[frame]:
            raise ValueError(f"frame {frame} of {self.uri} is damaged")
        return data

    def read(self, place: int, n_tokens: int) -> bytes:
        """``n_tokens`` ids from token ``place`` on, as unsigned 32-bit integers. The last frame is remembered."""
        start, stop, parts = place * self.id_bytes, (place + n_tokens) * self.id_bytes, []
        while start < stop:
            frame = int(np.searchsorted(self.stops, start, side="right"))
            if frame != self.frame:
                packed = self.source.read_at(int(self.sizes[frame]), int(self.offsets[frame]))
                self.frame, self.content = frame, self._checked(frame, self.decompress(packed))
            first = int(self.stops[frame]) - len(self.content)
            parts.append(self.content[start - first:stop - first])
            start = int(self.stops[frame])
        return np.frombuffer(b"".join(parts), f"<u{self.id_bytes}").astype("<u4").tobytes()

    def close(self) -> None:
        self.source.close()


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Tokenise documents and write them to new files in ``folder``, in ascending order of their ids.

    ``folder`` must be reachable for all executors; ``end_id`` follows each document. Returns the index, one row per
    document: doc_id, path, file (number of the file; files ascend by id), place (tokens before it in the file) and
    n_tokens. NULL and empty texts consist of ``end_id`` alone, NULL ids come first, and rows that repeat an id are
    documents of their own. An empty table gives an empty index. Files that a lost or repeated task leaves behind are
    not in the index.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = piece_tokens(vocabulary.value), array("I", [end_id]).tobytes()
        id_bytes = 2 if max(len(encode.n_bytes) - 1, end_id) < 1 << 16 else 4
        number, writer, place = TaskContext.get().partitionId(), None, 0
        path = f"{folder.rstrip('/')}/{number:06d}-{uuid.uuid4().hex}.tokens.zst"
        for batch in batches:
            if not batch.num_rows:
                continue
            writer = writer or TokenFileWriter(path, id_bytes)
            counts = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                writer.add(doc_id, ids)
                counts.append(len(ids) // 4)
            places = place + np.cumsum(counts) - counts
            place += sum(counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([path] * len(counts)), pa.array([number] * len(counts), pa.int64()),
                 pa.array(places, pa.int64()), pa.array(counts, pa.int64())],
                ["doc_id", "path", "file", "place", "n_tokens"])
        if writer:
            writer.close()

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(run, INDEX), "token-index")


def with_starts(index: DataFrame) -> DataFrame:
    """Add ``start``, the tokens of all documents before each one over all files."""
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("_tokens"))  # one row per file
    before = F.sum("_tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(before, F.lit(0)).alias("_before"))
    return index.join(files, "file").withColumn("start", F.col("_before") + F.col("place")).drop("_before")


def read_tokens(index: DataFrame) -> DataFrame:
    """Add ``ids``, read from the files, to the rows of an index or of a part of it.

    Ids are little-endian unsigned 32-bit integers. Tasks share the documents evenly, whatever file they lie in, and
    decompress only frames that hold one of theirs.
    """
    columns = index.columns
    path, place, n_tokens = (columns.index(name) for name in ("path", "place", "n_tokens"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = None
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part, ids = batch.slice(start, 1024), []
                for uri, at, n in zip(*(part.column(i).to_pylist() for i in (path, place, n_tokens))):
                    if opened is None or opened.uri != uri:
                        if opened:
                            opened.close()
                        opened = TokenFile(uri)
                    ids.append(opened.read(at, n))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())], [*columns, "ids"])
        if opened:
            opened.close()

    tasks = max(1, index.select("file").distinct().count())
    spread = index.repartitionByRange(tasks, "file", "place").sortWithinPartitions("file", "place")
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in index.schema)
    return spread.mapInArrow(run, schema + ", ids binary")
