"""Harmonic packing of tokenised documents into training sequences.

Lengths fall into classes by the reciprocal of the capacity: class k holds k
pieces in every sequence.  Documents may be cut, so each is cut into full
sequences and one piece for every binary digit of the rest; all pieces of a
class then have exactly 1/k of the capacity and fill their sequences without
padding.  Every task fills its own sequences; what is left open at its end is
closed in groups whose length is a power of two.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.texts import id_and_text, read_corpus, utf8
from ledgerline.session import WorkTables

CAPACITY = 2048
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Words whose ids a task remembers before it starts afresh, and texts it encodes at once.
CACHED_WORDS = 600_000
TEXTS_AT_ONCE = 100
# ASCII marks at the end of a word, but for the apostrophe, which may open an ending like 's.
CLOSING_MARKS = string.punctuation.replace("'", "").encode()


class WordIds:
    """Token ids of texts from remembered ids of their words, as little-endian 32-bit integers.

    For tokenizers that ignore case, drop white space and never join a letter or
    digit with a following mark: their ids of a text are those of its words in a
    row, and those of a word are its stem's and its closing marks'.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.known: dict[bytes, bytes] = {}
        self.closing = np.zeros(tokenizer.get_vocab_size(), bool)
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if suffix:
            self.closing[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text."""
        words = [t.lower().split() for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        self._learn(set(filterfalse(self.known.__contains__, chain.from_iterable(words))))
        # A text that may spell a special token goes to the tokenizer as a whole.
        return [self._whole(t) if b"<|" in t else b"".join(map(self.known.__getitem__, w)) for t, w in zip(texts, words)]

    def _whole(self, text: bytes) -> bytes:
        return array("I", self.tokenizer.encode(text.decode(), add_special_tokens=False).ids).tobytes()

    def _learn(self, words: set[bytes]) -> None:
        split = {}
        for word in words:
            stem = word.rstrip(CLOSING_MARKS)
            if stem and len(stem) < len(word) and (stem[-1:].isalnum() or stem.decode().lower()[-1].isalnum()):
                split[word] = stem, word[len(stem):]
        new = (words - split.keys()).union(*split.values()).difference(self.known)
        letters = [w for w in new if w.decode().isalpha()]
        self._learn_letters(letters)
        other = list(new.difference(self.known))
        for word, found in zip(other, self.tokenizer.encode_batch_fast([w.decode() for w in other], add_special_tokens=False)):
            self.known[word] = array("I", found.ids).tobytes()
        for word, (stem, marks) in split.items():
            self.known[word] = self.known[stem] + self.known[marks]

    def _learn_letters(self, words: list[bytes]) -> None:
        """Words of letters only, encoded in one text: each ends at a token that closes a word.

        Where the numbers of words and of closing tokens differ, nothing is learnt here.
        """
        ids = np.array(self.tokenizer.encode(b" ".join(words).decode(), add_special_tokens=False).ids, "<u4")
        ends = ((np.flatnonzero(self.closing[ids]) + 1) * 4).tolist() if len(ids) else []
        if len(ends) == len(words):
            raw = ids.tobytes()
            self.known.update((word, raw[start:end]) for word, start, end in zip(words, [0, *ends], ends))


def cut_lengths(length: int, capacity: int) -> list[int]:
    """Full sequences first, then a piece for each binary digit of the rest, largest first."""
    rest = length % capacity
    return [capacity] * (length // capacity) + [1 << b for b in range(capacity.bit_length() - 2, -1, -1) if rest >> b & 1]


class Bins:
    """Open sequences of one task: for each piece length the pieces waiting for a full sequence."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.waiting: dict[int, list[tuple]] = {}

    def add(self, size: int, piece: tuple) -> list[tuple]:
        """Rows of the sequence that this piece completes, if any."""
        pieces = self.waiting.setdefault(size, [])
        pieces.append(piece)
        if len(pieces) * size < self.capacity:
            return []
        self.waiting[size] = []
        return self._close(size, pieces)

    def _close(self, size: int, pieces: list[tuple]) -> list[tuple]:
        self.next_id += 1
        return [(*piece, self.next_id - 1, i * size) for i, piece in enumerate(pieces)]

    def rest(self) -> list[tuple]:
        """Close what is left in sequences of a power-of-two length."""
        rows = []
        for size, pieces in self.waiting.items():
            while pieces:
                count = 1 << (len(pieces).bit_length() - 1)
                rows += self._close(size, pieces[:count])
                pieces = pieces[count:]
        self.waiting = {}
        return rows


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row for each piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` are little-endian 32-bit token ids; every document ends with id 1,
    so an empty or null text is one token.  ``start`` counts the document's ids
    before the piece, ``offset`` the sequence's.  Repeated rows are packed each.
    ``capacity`` must be a power of two.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = id_and_text(docs, id_col, text_col)
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = WordIds(Tokenizer.from_str(vocabulary.value))
        bins = Bins(capacity, TaskContext.get().partitionId() << 32)
        end, id_type = array("I", [END_ID]).tobytes(), None

        def made(rows: list[tuple]) -> pa.RecordBatch:
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            id_type, rows = batch.column(0).type, []
            encoded = (ids for i in range(0, batch.num_rows, TEXTS_AT_ONCE)
                       for ids in word_ids.encode(utf8(batch.column(1).slice(i, TEXTS_AT_ONCE))))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded):
                ids += end
                start, total = 0, len(ids) // 4
                for size in cut_lengths(total, capacity):
                    rows += bins.add(size, (doc_id, start, size, ids[4 * start:4 * (start + size)], total))
                    start += size
                if len(rows) >= 5000:
                    yield made(rows)
                    rows = []
            if rows:
                yield made(rows)
        if rows := bins.rest():
            yield made(rows)

    return docs.mapInArrow(run, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, "
                                "sequence_id long, offset long")


def default_tokenizer() -> str:
    """The packing tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document; ids are reported as their CRC-32."""
    packed = pack_documents(read_corpus(spark, tables_dir), default_tokenizer())
    return WorkTables(spark, "packing").finish(packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))
