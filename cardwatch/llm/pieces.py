"""SentencePiece ids of whole texts, with giant texts encoded in parallel chunks.

A sequence of pieces is what a byte-pair model makes of a text exactly if its
merges leave every two neighbouring pieces as they are. A text is thus the one
path of weight 0 through all its pieces, where a pair that the merges would
change weighs minus infinity. That makes encoding a max-plus product:

1. A giant text is cut into chunks at fixed places. Each chunk yields a matrix
   from the pieces that may cross its start to those that may cross its end.
2. The matrices of a text are multiplied in order, which tells the piece that
   crosses each cut.
3. Each chunk is traced back between its two known pieces, on its own.

Texts of one chunk have no cut; the library encodes them directly.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.storage import materialize, read

SPACE = "▁"
#: Characters of a chunk.
CHUNK = 65_536
#: Remembered pairs; beyond, the memory starts afresh.
REMEMBERED = 200_000


class PieceModel:
    """A byte-pair SentencePiece model with byte fallback and no text normalisation."""

    def __init__(self, proto: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=proto)
        model = self.library
        if model.normalize("ﬁ \t½ ") != f"{SPACE}ﬁ{SPACE}\t½{SPACE}":
            raise ValueError("the model changes texts beyond marking spaces")
        plain = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.rank = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.starts = {piece[:n] for piece in self.ids for n in range(1, len(piece) + 1)}
        self.pairs: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces that the merges make of a short text: best pair first, leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.rank.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def stable(self, left: str, right: str) -> bool:
        """True if the merges leave this pair of pieces as it is."""
        pair = (left, right)
        if pair not in self.pairs:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            self.pairs[pair] = self.merged(left + right) == [p for p in pair if p]
        return self.pairs[pair]

    def pieces_at(self, text: str, at: int) -> Iterator[str]:
        """Every piece that the text has at this place; an unknown character is a piece by itself."""
        yield text[at]
        for end in range(at + 2, min(at + self.longest, len(text)) + 1):
            piece = text[at:end]
            if piece not in self.starts:
                return
            if piece in self.ids:
                yield piece

    def crossing(self, text: str, cut: int) -> list[tuple[int, int]]:
        """Pieces that begin before `cut` and end at or after it, as (start, end)."""
        if cut <= 0:
            return [(0, 0)]
        return [
            (at, at + len(piece)) for at in range(max(0, cut - self.longest), cut)
            for piece in self.pieces_at(text, at) if at + len(piece) >= cut
        ]

    def paths(self, text: str, start: int, stop: int, entries: list[tuple[int, int]]) -> dict[tuple[int, int], dict]:
        """All stable paths from `entries` up to `stop`: for each piece reached, its predecessors.

        Paths from different entries soon meet, so this costs little more than one path.
        """
        reached: dict[tuple[int, int], dict] = {entry: {} for entry in entries}
        ends: dict[int, list[tuple[int, int]]] = {}
        for entry in entries:
            ends.setdefault(entry[1], []).append(entry)
        for at in range(start, stop):
            for piece in self.pieces_at(text, at) if at in ends else ():
                to = (at, at + len(piece))
                for last in ends[at]:
                    if self.stable(text[last[0] : last[1]], piece):
                        if to not in reached:
                            reached[to] = {}
                            ends.setdefault(to[1], []).append(to)
                        reached[to][last] = None
        return reached

    def transfer(self, text: str, start: int, stop: int) -> np.ndarray:
        """Weights from each piece that may cross `start` to each that may cross `stop`."""
        entries, exits = self.crossing(text, start), self.crossing(text, stop)
        reached = self.paths(text, start, stop, entries)
        mask = {entry: 1 << i for i, entry in enumerate(entries)}
        for piece in sorted(reached, key=lambda p: (p[0], p[1])):
            for last in reached[piece]:
                mask[piece] = mask.get(piece, 0) | mask[last]
        weights = [[0.0 if mask.get(out, 0) >> i & 1 else -np.inf for out in exits] for i in range(len(entries))]
        return np.array(weights).reshape(len(entries), len(exits))

    def trace(self, text: str, start: int, stop: int, entry: int, leave: int) -> list[int]:
        """Ids of the pieces after `entry` up to and with `leave`, both by their place among those crossing."""
        first, piece = self.crossing(text, start)[entry], self.crossing(text, stop)[leave]
        reached, found = self.paths(text, start, stop, [first]), []
        while piece != first:
            found.append(text[piece[0] : piece[1]])
            piece = next(iter(reached[piece]))
        return [i for p in reversed(found) for i in self.piece_ids(p)]

    def piece_ids(self, piece: str) -> list[int]:
        """The id of a piece, or the ids of its bytes if it is an unknown character."""
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode("utf-8")]


@lru_cache(maxsize=1)
def loaded(proto: bytes) -> PieceModel:
    """The model, kept for the next task of the same Python worker."""
    return PieceModel(proto)


def times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus product."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def crossings(matrices: list[np.ndarray]) -> list[int]:
    """The crossing piece at every cut, given the chunks' matrices in order."""
    prefix = [np.zeros((1, 1))]
    for matrix in matrices:
        prefix.append(times(prefix[-1], matrix))
    at = [int(prefix[-1][0].argmax())]
    for before, matrix in zip(prefix[-2::-1], matrices[::-1]):
        at.append(int((before[0] + matrix[:, at[-1]]).argmax()))
    return at[::-1]


def encode_giants(texts: DataFrame, proto: bytes, chunk: int) -> DataFrame:
    """(digest, text) to (digest, ids), every chunk of a text in a row of its own."""
    model = texts.sparkSession.sparkContext.broadcast(proto)  # a model file: a few MB
    schema = "digest string, chunk int, text string, start int, stop int"

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        margin = loaded(model.value).longest
        for frame in frames:
            for digest, text in zip(frame["digest"], frame["text"]):
                text = SPACE + text.replace(" ", SPACE)
                for number, at in enumerate(range(0, len(text), chunk)):
                    # Both neighbours see the same text around their cut, so they list the same pieces.
                    first, stop = max(0, at - margin), min(at + chunk, len(text))
                    yield pd.DataFrame([(digest, number, text[first : stop + margin], at - first, stop - first)], columns=["digest", "chunk", "text", "start", "stop"])

    def transfer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = loaded(model.value)
        for frame in frames:
            found = [pieces.transfer(t, a, b) for t, a, b in zip(frame["text"], frame["start"], frame["stop"])]
            yield pd.DataFrame({
                "digest": frame["digest"], "chunk": frame["chunk"], "entries": [len(m) for m in found],
                "weights": [m.ravel() for m in found],
            })

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        # A text of 2 GB, the most that a row can hold, has some 30,000 small matrices.
        rows = rows.sort_values("chunk")
        at = crossings([np.asarray(w).reshape(n, -1) for n, w in zip(rows["entries"], rows["weights"])])
        return pd.DataFrame({"digest": rows["digest"], "chunk": rows["chunk"], "entry": at[:-1], "leave": at[1:]})

    def trace(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = loaded(model.value)
        for frame in frames:
            found = [pieces.trace(*row) for row in frame[["text", "start", "stop", "entry", "leave"]].itertuples(index=False, name=None)]
            yield pd.DataFrame({"digest": frame["digest"], "chunk": frame["chunk"], "ids": found})

    # Adaptive execution would merge the few rows of a giant text into one task, but leaves a stated number of partitions.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = materialize(texts.mapInPandas(cut, schema).repartition(tasks, "digest", "chunk"))
    states = (
        chunks.mapInPandas(transfer, "digest string, chunk int, entries int, weights array<double>")
        .groupBy("digest").applyInPandas(combine, "digest string, chunk int, entry int, leave int")
    )
    return (
        chunks.join(states, ["digest", "chunk"]).repartition(tasks, "digest", "chunk").mapInPandas(trace, "digest string, chunk int, ids array<int>")
        .groupBy("digest").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "ids"))), lambda c: c["ids"])).alias("ids"))
    )


def encode(docs: DataFrame, model_file: str, text: str = "text", to: str = "ids", chunk: int = CHUNK) -> DataFrame:
    """Add `to`: the SentencePiece ids of `text` as an array of int, equal to the library's own.

    Null texts have null ids and empty texts none. Equal giant texts are
    encoded once. Repeated rows and other columns pass unchanged; a column named
    `to` is replaced.
    """
    spark = docs.sparkSession
    with open(model_file, "rb") as file:
        proto = file.read()
    model = spark.sparkContext.broadcast(proto)

    # Arrow arrays, since a batch of texts as Python objects takes several times the memory.
    @F.arrow_udf("array<int>")
    def ids(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = loaded(model.value).library
        for part in parts:
            values, ends = array("i"), [0]
            for text in part:
                values.extend(library.encode(text.as_py() or ""))
                ends.append(len(values))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.asarray(values)), mask=part.is_null())

    giant = F.coalesce(F.length(docs[text]) >= chunk, F.lit(False))
    kept = [docs[c] for c in docs.columns if c != to]
    small = docs.where(~giant).select(*kept, ids(docs[text]).alias(to))
    large = docs.where(giant)
    digest = F.sha2(docs[text], 256)
    coded = encode_giants(large.select(digest.alias("digest"), docs[text].alias("text")).dropDuplicates(["digest"]), proto, chunk)
    return small.union(large.join(coded, digest == coded["digest"]).select(*kept, coded["ids"].alias(to)))


def decode(tokens: DataFrame, model_file: str, ids: str = "ids", to: str = "text") -> DataFrame:
    """Add `to`: the text of an array of ids. The mark U+2581 comes back as a space; null ids give null."""
    with open(model_file, "rb") as file:
        model = tokens.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("string")
    def text(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = loaded(model.value).library
        for part in parts:
            yield pa.array((None if not i.is_valid else library.decode(i.values.to_numpy().tolist()) for i in part), pa.string())

    return tokens.withColumn(to, text(ids))


def model_path() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_ids(spark, folder: str) -> DataFrame:
    """Ids of every document, their number, and whether decoding them gives the text again."""
    coded = encode(read(spark, folder, "documents").select("doc_id", "text"), model_path())
    return decode(coded, model_path(), to="decoded").select(
        "doc_id", F.size("ids").alias("n_ids"), "ids", F.col("text").eqNullSafe(F.col("decoded")).alias("round_trip")
    )
