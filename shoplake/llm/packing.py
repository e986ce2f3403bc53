"""Packing of tokenised examples into training sequences under several limits at once.

Every task packs the examples of its partition as they stream by and holds a bounded number of open sequences. An
example goes to the open sequence with the largest dot product of what the example needs and what the sequence has
left, each measured as a share of its limit, over tokens, segments and loss-bearing tokens.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN_SEQUENCES = 32
CACHED_WORDS = 600_000
_PUNCTUATION = ".,!*&%$#|"

PIECES = ("id bigint, start bigint, length bigint, ids binary, tokens bigint, bears_loss boolean, "
          "sequence_id bigint, offset bigint")


def _byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte: itself if printable, else one from U+0100 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


class WordTokens:
    """Token ids of texts, found word by word and remembered.

    This suits vocabularies whose tokens never span white space. Plain words of a vocabulary that ignores case are
    split by its merge rules alone, without the slower steps that only matter for other characters.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merger = Tokenizer(self.tokenizer.model)
        self.merger.pre_tokenizer = WhitespaceSplit()
        last = [i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]
        self.is_last = np.zeros(self.tokenizer.get_vocab_size() + 1, dtype=bool)
        self.is_last[last] = True
        self.letters = _byte_letters()
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        probe = ["Straße", "Éclair", "año", "unbelievable"]
        self.plain = self._merge([p.lower() for p in probe]) == [self._encode(p) for p in probe]

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _merge(self, words: list[str]) -> list[bytes]:
        """Ids of words in lower case, all split in one call; a word's last token is marked as such."""
        letters = " ".join(words).encode().decode("latin-1").translate(self.letters | {32: " "})
        ids = np.array(self.merger.encode_batch_fast([letters], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = (np.flatnonzero(self.is_last[ids]) + 1) * 4
        data, start, out = ids.tobytes(), 0, []
        for end in ends.tolist():
            out.append(data[start:end])
            start = end
        return out

    def _learn(self, words: set[str]) -> None:
        if len(self.words) + len(words) > CACHED_WORDS:
            self.words.clear()
            self.parts.clear()
        split = {}
        for word in words:
            head = word.rstrip(_PUNCTUATION)
            # Letters and the punctuation behind them never share a token. From U+0130 on, case is less simple.
            if self.plain and head.isalpha() and max(head) < "\u0130":
                split[word] = head.lower(), word[len(head):]
            else:
                self.words[word] = self._encode(word)
        new = list({head for head, _ in split.values()}.difference(self.parts))
        if new:
            self.parts.update(zip(new, self._merge(new), strict=True))
        for word, (head, tail) in split.items():
            if tail and tail not in self.parts:
                self.parts[tail] = self._encode(tail)
            self.words[word] = self.parts[head] + self.parts[tail] if tail else self.parts[head]

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        for text in texts:
            if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # str.split takes these for white space
                yield self._encode(text)
                continue
            words = text.split()
            new = set(words).difference(self.words)
            if new:
                self._learn(new)
                if not self.words.keys() >= set(words):  # the cache was emptied
                    self._learn(set(words).difference(self.words))
            yield b"".join([self.words[word] for word in words])


@cache
def word_tokens(tokenizer_json: str) -> WordTokens:
    """One instance per Python process, so that later tasks find the words of earlier ones."""
    return WordTokens(tokenizer_json)


class _Packer:
    def __init__(self, limits: tuple[int, int, int], cut: bool, first_id: int):
        self.limits, self.cut, self.next_id = np.array(limits), cut, first_id
        self.left = np.zeros((0, 3), dtype=np.int64)
        self.open: list[list[tuple]] = []
        self.done: list[tuple] = []

    def close(self, i: int) -> None:
        pieces, offset = self.open.pop(i), 0
        self.left = np.delete(self.left, i, axis=0)
        for piece in pieces:
            self.done.append((*piece, self.next_id, offset))
            offset += piece[2]
        self.next_id += 1

    def add(self, id_, ids: np.ndarray, loss: bool, start: int = 0, tokens: int | None = None) -> None:
        tokens = len(ids) if tokens is None else tokens
        while len(ids):
            whole = int(min(self.limits[0], self.limits[2] if loss else self.limits[0]))
            need = np.array([min(len(ids), whole), 1, min(len(ids), whole) * loss])
            fits = (self.left >= need).all(axis=1)
            if fits.any():
                i = int(np.where(fits, (self.left / self.limits) @ (need / self.limits), -1).argmax())
            elif len(self.open) < OPEN_SEQUENCES:
                i = len(self.open)
                self.open.append([])
                self.left = np.vstack([self.left, self.limits])
            elif self.cut:  # fill the sequence that has the most room, and go on with the rest
                room = np.minimum(self.left[:, 0], self.left[:, 2]) if loss else self.left[:, 0]
                i = int(room.argmax())
                need[0], need[2] = room[i], room[i] * loss
            else:
                self.close(int(self.left[:, 0].argmin()))
                continue
            n = int(need[0])
            self.open[i].append((id_, start, n, ids[:n].tobytes(), tokens, loss))
            self.left[i] -= need
            ids, start = ids[n:], start + n
            if not (self.left[i, 0] and self.left[i, 1]) or (loss and self.cut and not self.left[i, 2]):
                self.close(i)

    def finish(self) -> None:
        """Close what is open; where cutting is allowed, refill it first and end on powers of two."""
        pieces = [piece for sequence in self.open for piece in sequence] if self.cut else []
        if self.cut:
            self.open, self.left = [], np.zeros((0, 3), dtype=np.int64)
        waiting = sum(piece[2] for piece in pieces)
        room = self.limits.copy()
        for id_, start, n, ids, tokens, loss in pieces:
            ids = np.frombuffer(ids, "<u4")
            while len(ids):
                if not self.open:
                    size = self.limits[0] if waiting >= self.limits[0] else 1 << (waiting.bit_length() - 1)
                    room = np.array([min(size, self.limits[0]), *self.limits[1:]])
                    self.open, self.left = [[]], room[None].copy()
                n = int(min(len(ids), room[0], room[2] if loss else room[0]))
                if n:
                    self.open[0].append((id_, start, n, ids[:n].tobytes(), tokens, loss))
                    room -= [n, 1, n * loss]
                    ids, start, waiting = ids[n:], start + n, waiting - n
                if not n or not room[0] or not room[1]:
                    self.close(0)
        while self.open:
            self.close(0)

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.done)) or [()] * 8
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()]
        names = ["id", "start", "length", "ids", "tokens", "bears_loss", "sequence_id", "offset"]
        self.done = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def pack_examples(examples: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                  loss_col: str | None = None, max_tokens: int = 2048, max_segments: int = 512,
                  max_loss_tokens: int | None = None, end_id: int = 1, cut: bool = True) -> DataFrame:
    """Tokenise texts and place them in sequences within all three limits.

    ``loss_col`` says whether a row's tokens bear loss (NULL: no); without it all do. ``end_id`` follows each text.
    With ``cut`` a text may continue in another sequence, so that sequences come out full; only the last ones of a
    partition are shorter, with lengths that are powers of two where the limits allow. Without it, only texts longer
    than a sequence are divided.

    Returns one row per piece: id, start (the text's tokens before it), length, ids (little-endian unsigned 32-bit
    integers), tokens (of the whole text), bears_loss, sequence_id and offset in that sequence. NULL and empty texts
    consist of ``end_id`` alone. Rows that repeat an id are packed each on its own; ids may be NULL.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = examples.sparkSession.sparkContext.broadcast(f.read())
    limits = (max_tokens, max_segments, max_loss_tokens or max_tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokens(vocabulary.value)
        packer = _Packer(limits, cut, TaskContext.get().partitionId() << 33)
        end = array("I", [end_id]).tobytes()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                ids, texts, loss = (column.to_pylist() for column in batch.slice(start, 256).columns)
                for id_, found, bears in zip(ids, encode(texts), loss):
                    packer.add(id_, np.frombuffer(found + end, "<u4"), bears)
                if packer.done:
                    yield packer.take()
        packer.finish()
        yield packer.take()

    loss = F.coalesce(F.col(loss_col).cast("boolean"), F.lit(False)) if loss_col else F.lit(True)
    rows = examples.select(F.col(id_col).cast("bigint"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                           loss.alias("loss"))
    return rows.mapInArrow(run, PIECES)
