"""Near-duplicate documents by SimHash fingerprints and Burkhard-Keller trees.

A document's fingerprint has a bit set where more than half of its shingle
hashes have it. Documents whose fingerprints differ in at most `distance` bits
are linked, and links are followed to whole groups.

Two fingerprints within `distance` bits agree in full on at least one of
`distance + 1` bands, so one tree per band value finds every link. Each tree
goes by shuffle to the task that searches it: all trees together grow with the
corpus, so they are never broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.links import join_groups, split_large_cells, whole_cells
from cardwatch.llm.storage import materialize
from cardwatch.operators.components import connected_components

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
HASH_SEED = 42
BITS = 64
#: Fingerprints of one band value that one tree holds; more are cut into blocks.
TREE_ROWS = 4096
#: Steps of a search that are taken together.
FRONTIER = 1_000_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text, unsigned; 0 for a text without words."""
    words = WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in map(b" ".join, shingles)), np.uint64)
    set_bits = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        bits = np.unpackbits(part.astype(">u8").view(np.uint8)).reshape(-1, BITS)
        set_bits += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def tree_links(cell: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """Group the fingerprints of each cell that are linked, by one tree per cell.

    `cell` is sorted. Returns for each fingerprint the smallest index of its
    group. All trees of the call are built and searched level by level together.
    """
    count = len(cell)
    root = np.searchsorted(cell, cell)
    at, waiting = root.copy(), np.flatnonzero(root != np.arange(count))
    slots, children = [], []
    while len(waiting):
        # The first fingerprint at each distance from a node becomes its child.
        slot = at[waiting] * (BITS + 1) + np.bitwise_count(prints[waiting] ^ prints[at[waiting]])
        taken, first, place = np.unique(slot, return_index=True, return_inverse=True)
        slots.append(taken)
        children.append(waiting[first])
        at[waiting] = waiting[first][place]
        waiting = waiting[at[waiting] != waiting]
    slot = np.concatenate([np.empty(0, np.int64), *slots])
    child = np.concatenate([np.empty(0, np.int64), *children])
    order = np.argsort(slot)
    slot, child = slot[order], child[order]

    labels = np.arange(count)
    steps = [(np.arange(count), root)]
    while steps:
        query, node = steps.pop()
        if len(query) > FRONTIER:
            half = len(query) // 2
            steps += [(query[:half], node[:half]), (query[half:], node[half:])]
            continue
        apart = np.bitwise_count(prints[query] ^ prints[node]).astype(np.int64)
        near = apart <= distance
        join_groups(labels, query[near], node[near])
        # By the triangle inequality only these edges can lead to a link.
        low = np.searchsorted(slot, node * (BITS + 1) + np.maximum(apart - distance, 0))
        high = np.searchsorted(slot, node * (BITS + 1) + np.minimum(apart + distance, BITS), side="right")
        width = high - low
        if width.any():
            offset = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
            steps.append((np.repeat(query, width), child[np.repeat(low, width) + offset]))
    return labels


def fingerprints(docs: DataFrame, doc_id: str, text: str, shingle_words: int) -> DataFrame:
    """`doc_id` and `fingerprint` (a signed long with the same bits) of every row."""

    def prints(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = np.array([fingerprint(t, shingle_words) for t in frame["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "fingerprint": values.view(np.int64)})

    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    return rows.mapInPandas(prints, "doc_id long, fingerprint long")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """Return doc_id, fingerprint (long) and component_id for every row of `docs`.

    `component_id` is the smallest doc_id reachable over links, so the row with
    `doc_id = component_id` represents its group. Null and empty texts have
    fingerprint 0 and are linked like others. A text of fewer words than a
    shingle is one shingle. Rows that repeat a doc_id each get a row. Ids are
    whole numbers; a null id belongs to its group but never names one. Other
    columns of `docs` are ignored.
    """
    prints = materialize(fingerprints(docs, doc_id, text, shingle_words))
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).where("first_id IS NOT NULL"))
    width = -(-BITS // (distance + 1))
    bands = F.array(*[
        F.struct(
            F.lit(i).alias("band"),
            F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << min(width, BITS - low)) - 1)).alias("value"),
        )
        for i, low in enumerate(range(0, BITS, width))
    ])
    banded = classes.select("fingerprint", "first_id", F.inline(bands))

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_cells(frames, "cell"):
            ids = frame["first_id"].to_numpy()
            labels = tree_links(frame["cell"].to_numpy(), frame["fingerprint"].to_numpy().view(np.uint64), distance)
            linked = labels != np.arange(len(labels))
            yield pd.DataFrame({"a": ids[linked], "b": ids[labels[linked]]})

    edges = (
        split_large_cells(banded, ["band", "value"], "first_id", TREE_ROWS)
        .select("cell", "fingerprint", "first_id")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInPandas(link, "a long, b long")
    )
    groups = classes.join(connected_components(edges, "a", "b"), F.col("first_id") == F.col("id"), "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Keep one document of each group, that with the smallest id.

    Rows with a null id stay. Rows that repeat an id stay or go together.
    """
    found = near_duplicates(docs, doc_id, text, **options)
    copies = found.where("doc_id != component_id").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, docs[doc_id] == copies["_copy"], "left_anti")


def fingerprint_groups(spark, folder: str) -> DataFrame:
    """Fingerprint and group of every document, by three-word shingles and three bits."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs, shingle_words=3, distance=3).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
