"""Packing tokenised documents into training sequences by best-fit decreasing.

Each task collects the token ids of some documents and packs them on its own,
so nothing is shuffled and memory stays bounded:

1. Documents of a window or more give off full windows first.
2. What is left goes, longest first, into the open window that it fills best.
   A segment tree over the windows' remaining capacities finds that window.
3. Windows that still miss much, mostly the last one, are cut into sequences
   whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from cardwatch.llm.storage import read

WINDOW = 2048
#: A window that misses more than this share is cut into powers of two.
SPARE = 1 / 64
#: Tokens that are packed together, and written in one piece. Longer documents make larger groups.
GROUP = 4_000_000
#: Texts that are tokenised together.
PART = 500
#: Remembered words; beyond, those that were seen only once are forgotten.
REMEMBERED = 500_000
#: A letter or digit before a punctuation mark. The bar is left out, since special tokens such as <|endoftext|> hold it.
WORD_END = r"([0-9A-Za-z])([!-/:-@\[-`{}~])"

PIECES = "doc_id long, start long, length long, ids array<int>, doc_tokens long, sequence_id long, offset long"


class WordIds:
    """Token ids of whole texts, by a memory of their words.

    The tokenizer never joins characters across white space, nor a letter or
    digit to a mark after it, so texts are cut there and each distinct word is
    tokenised once, whatever marks follow it. `number` numbers the words;
    `first` and `size` hold the place of each word's ids in `ids`, and `used` in
    how many parts it was seen.
    """

    def __init__(self, file: bytes):
        self.tokenizer = Tokenizer.from_buffer(file)
        self.number: dict[str, int] = {}
        self.ids = np.empty(0, np.int32)
        self.first, self.size, self.used = (np.empty(0, np.int64) for _ in range(3))

    def learn(self, words: list[str]) -> None:
        """Tokenise words met for the first time."""
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        size = np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.first = np.append(self.first, len(self.ids) + np.cumsum(size) - size)
        self.size = np.append(self.size, size)
        self.used = np.append(self.used, np.zeros_like(size))
        self.ids = np.append(self.ids, np.array(found.ids, np.int32))

    def forget(self) -> None:
        """Keep the words seen more than once since the last time, or none if those are too many."""
        kept = self.used > 1
        kept &= kept.sum() <= REMEMBERED // 2
        words = [w for w, k in zip(self.number, kept) if k]
        self.ids, self.first = self.gather(np.flatnonzero(kept))
        self.size, self.used = self.size[kept], np.zeros(len(words), np.int64)
        self.number = dict(zip(words, range(len(words))))

    def gather(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of numbered words in a row, and where each word's begin."""
        size = self.size[words]
        begin = np.cumsum(size) - size
        return self.ids[np.repeat(self.first[words] - begin, size) + np.arange(size.sum())], begin

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; none for a null."""
        if len(self.number) > REMEMBERED:
            self.forget()
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(texts.fill_null(""), WORD_END, r"\1 \2"))
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.number.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(numbers < 0)
        if len(new):
            numbers[new] = len(self.number) + np.arange(len(new))
            self.learn(distinct[new].tolist())
        self.used[numbers] += 1
        ids, begin = self.gather(numbers[coded.indices.to_numpy()])
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        return np.split(ids, np.append(begin, len(ids))[ends[:-1]])


@lru_cache(maxsize=1)
def loaded(file: bytes) -> WordIds:
    """The tokenizer and its memory, kept for the next task of the same Python worker."""
    return WordIds(file)


class OpenWindows:
    """Open windows by remaining capacity, under a segment tree that counts them."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, number: int, free: int) -> None:
        self.windows[free].append(number)
        node = free + self.leaves
        while node:
            self.count[node] += 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove a window with the least capacity of at least `need`; return it and that capacity."""
        node = need + self.leaves
        while not self.count[node]:
            while node & 1:  # what follows a right child lies beside its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.leaves
        while node:
            self.count[node] -= 1
            node >>= 1
        return self.windows[free].pop(), free


def best_fit(sizes: list[int], window: int) -> list[list[int]]:
    """Windows as lists of the items in them, for items of 1 to `window` tokens."""
    tree, windows = OpenWindows(window), []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        number, free = tree.take(sizes[item]) or (len(windows), window)
        if number == len(windows):
            windows.append([])
        windows[number].append(item)
        if free > sizes[item]:
            tree.add(number, free - sizes[item])
    return windows


def sequences(sizes: list[int], window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Pack documents of `sizes` tokens; each sequence is a list of (document, start, length)."""
    for doc, size in enumerate(sizes):
        yield from ([(doc, start, window)] for start in range(0, size - window + 1, window))
    rests = [(doc, size - size % window, size % window) for doc, size in enumerate(sizes) if size % window]
    for items in best_fit([rest[2] for rest in rests], window):
        pieces = [rests[i] for i in items]
        filled = sum(piece[2] for piece in pieces)
        if window - filled <= SPARE * window:
            yield pieces
            continue
        for power in (1 << bit for bit in reversed(range(filled.bit_length())) if filled >> bit & 1):
            part = []
            while power:
                doc, start, length = pieces.pop(0)
                taken = min(length, power)
                part.append((doc, start, taken))
                power -= taken
                if taken < length:
                    pieces.insert(0, (doc, start + taken, length - taken))
            yield part


def pack(
    docs: DataFrame, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
    window: int = WINDOW, group: int = GROUP,
) -> DataFrame:
    """Return the pieces of all documents and their places in sequences of at most `window` tokens.

    A document's tokens are the ids of its text and `end_id`. A piece holds
    `length` of its `doc_tokens` tokens from `start` on, as `ids`, and lies at
    `offset` in its sequence. Pieces follow each other without gaps. A null or
    empty text has only its end; repeated rows are packed as often as they
    occur; a null doc_id stays null. Other columns are ignored. Sequence ids are
    unique within one run of the job: write the result before using it twice.
    """
    with open(tokenizer_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())  # a few MB

    def packed(names: list, texts: list[np.ndarray], first: int) -> Iterator[pa.RecordBatch]:
        """One group: its documents' names and ids, and the number of its first sequence."""
        placed = [
            (doc, start, length, number, offset)
            for number, pieces in enumerate(sequences([len(t) for t in texts], window), first)
            for (doc, start, length), offset in zip(pieces, np.cumsum([0, *(p[2] for p in pieces)]).tolist())
        ]
        rows = max(1, group // window)
        for at in range(0, len(placed), rows):
            doc, start, length, number, offset = zip(*placed[at : at + rows])
            ids = np.concatenate([texts[d][s : s + n] for d, s, n in zip(doc, start, length)])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([names[d] for d in doc], pa.int64()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(np.cumsum([0, *length]), pa.int32()), pa.array(ids, pa.int32())),
                    pa.array([len(texts[d]) for d in doc], pa.int64()), pa.array(number, pa.int64()), pa.array(offset, pa.int64()),
                ],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = loaded(model.value)
        number = TaskContext.get().partitionId() << 32
        names, texts, tokens = [], [], 0
        for batch in batches:
            for part in (batch.slice(at, PART) for at in range(0, batch.num_rows, PART)):
                found = [np.append(ids, np.int32(end_id)) for ids in words.encode(part.column(1))]
                names += part.column(0).to_pylist()
                texts += found
                tokens += sum(map(len, found))
                if tokens >= group:
                    for out in packed(names, texts, number):
                        yield out
                    number = out.column(5)[-1].as_py() + 1
                    names, texts, tokens = [], [], 0
        if texts:
            yield from packed(names, texts, number)

    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(run, PIECES)


@F.arrow_udf(LongType())
def ids_crc32(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Unsigned crc32 of ids, each as four bytes, least significant first."""
    for part in parts:
        yield pa.array((zlib.crc32(ids.values.to_numpy().astype("<i4").tobytes()) for ids in part), pa.int64())


def packed_documents(spark, folder: str) -> DataFrame:
    """Pieces and places of all documents in windows of 2,048 tokens, with a digest of each piece's ids."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read(spark, folder, "documents"), file, end_id=1).select(
        "doc_id", "start", "length", ids_crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
