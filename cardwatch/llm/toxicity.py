"""Toxic passages: segments of a text whose words speak for toxicity, taken together.

Each word has a log-odds score, learnt from labelled documents with a Dirichlet
prior. One pass over a text finds all segments of maximal score. A segment
counts by how far its score exceeds what the best segment of a clean text of
that length reaches by chance (an extreme-value distribution), and a logistic
curve turns the sum into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.labels import labelled_sample, logistic_fit
from cardwatch.llm.storage import materialize, read

#: Words are counted in this many hashed places, which bounds the score table.
PLACE_BITS = 20
PLACES = 1 << PLACE_BITS
#: Letters of the beginnings that speak for a word of which too little is known.
STEMS = (5, 4)
#: Labelled documents that the scores are learnt from, at most.
SAMPLE = 40_000
#: Weight of the prior in words, and what every word costs, so that chance segments stay short.
PRIOR, STEP_COST = 10_000.0, 0.1


def word_places(text: Column) -> Column:
    """Each word's places (letters and digits, lower case), in order, packed into a long.

    A word has a place for itself and one for each of its `STEMS`, which let
    rare inflected forms share what is known of their common beginning.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def places(word: Column) -> Column:
        packed = F.pmod(F.xxhash64(word), F.lit(PLACES))
        for i, letters in enumerate(STEMS, 1):
            place = F.pmod(F.xxhash64(F.lit(letters), F.substring(word, 1, letters)), F.lit(PLACES))
            packed = packed.bitwiseOR(F.shiftleft(place, i * PLACE_BITS))
        return packed

    return F.transform(words, places)


def unpacked(places: np.ndarray) -> np.ndarray:
    """One row per form of a word, the whole word first."""
    return np.stack([places >> i * PLACE_BITS & PLACES - 1 for i in range(len(STEMS) + 1)])


def word_scores(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Log-odds of each place for toxic against clean, drawn towards 0 by two standard errors."""
    both = toxic + clean
    prior = PRIOR * (both + 0.01) / (both + 0.01).sum()
    a, b = toxic + prior, clean + prior
    odds = np.log(a / (a.sum() - a)) - np.log(b / (b.sum() - b))
    error = 2 * np.sqrt(1 / a + 1 / b)
    return np.sign(odds) * np.maximum(np.abs(odds) - error, 0)


def chance_rate(scores: np.ndarray, clean: np.ndarray) -> float:
    """The rate at which high segment scores get rarer in clean text: sum(p * exp(rate * score)) = 1."""
    share = (clean + 1e-3) / (clean + 1e-3).sum()
    low, high = 0.0, 50 / max(scores.max(), 1.0)
    for _ in range(60):
        rate = (low + high) / 2
        low, high = (rate, high) if share @ np.exp(rate * scores) < 1 else (low, rate)
    return max(low, 1e-3)


def toxic_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All segments of maximal score as (start, stop, score), in order, in linear time.

    Each segment has a positive score that no part beats and no extension keeps.
    """
    total = np.cumsum(scores)
    # Per segment: start, stop, total before and after it, and the last earlier one with a smaller total before.
    found: list[tuple[int, int, float, float, int]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start, before, after = i, float(total[i] - scores[i]), float(total[i])
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= after:
                break
            start, _, before, _, earlier = found[j]
            del found[j:]
            j = earlier
        found.append((start, i + 1, before, after, j))
    return [(start, stop, after - before) for start, stop, before, after, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores by place, the chance rate, and the logistic curve of a document's evidence."""

    scores: np.ndarray
    rate: float
    slope: float = 1.0
    constant: float = 0.0

    def word_scores(self, places: np.ndarray) -> np.ndarray:
        """Scores of a text's words, each by its longest form that has one, less the step cost."""
        found = np.zeros(len(places), self.scores.dtype)
        for form in self.scores[unpacked(places)]:
            found = np.where(found == 0, form, found)
        return found - STEP_COST

    def passages(self, places: np.ndarray) -> list[tuple[int, int, float]]:
        """Segments beyond chance as (first word, end, evidence)."""
        if not len(places):
            return []
        chance = math.log(len(places) + 1)
        segments = toxic_segments(self.word_scores(places))
        return [(a, b, self.rate * s - chance) for a, b, s in segments if self.rate * s > chance]


def with_evidence(docs: DataFrame, model: ToxicityModel, doc_id: str, text: str) -> DataFrame:
    """doc_id, the summed evidence of all toxic passages, and their places in words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # PLACES numbers at most

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [shared.value.passages(np.asarray(p, np.int64)) for p in frame["places"]]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"],
                "evidence": [float(sum(x[2] for x in f)) for f in found],
                "passages": [[{"start": a, "stop": b, "evidence": e} for a, b, e in f] for f in found],
            })

    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), word_places(docs[text]).alias("places"))
    return rows.mapInPandas(
        scan, "doc_id long, evidence double, passages array<struct<start:int,stop:int,evidence:double>>"
    )


def score_toxicity(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
    train: str = "true", sample: int = SAMPLE,
) -> DataFrame:
    """Return doc_id, score (0 to 1), predicted and passages for every row of `docs`.

    `passages` holds each toxic passage by its first word, end and evidence.
    Learns from at most `sample` labelled documents that meet `train`, a SQL
    condition on `doc_id`. Only the text decides a score; null and empty texts
    score as clean ones do. Without labels of both kinds, every score is the
    share of toxic labels (0 without any). Rows that repeat an id each get a row.
    """
    known = labelled_sample(labels.where(train), doc_id, label, sample)
    spoken = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    learnt = spoken.join(F.broadcast(known), F.col("doc_id") == F.col("labelled"))  # `sample` rows at most
    counts = (
        learnt.select("label", F.explode(F.array_distinct(word_places(F.col("text")))).alias("places"))
        .groupBy("label", "places").count()  # combines most repeats before forms are told apart
        .select("label", "count", F.explode(F.array(*[
            F.shiftright("places", i * PLACE_BITS).bitwiseAND(F.lit(PLACES - 1)) for i in range(len(STEMS) + 1)
        ])).alias("place"))
        .groupBy("place").agg(F.sum(F.when(F.col("label") == 1, F.col("count")).otherwise(0)).alias("toxic"), F.sum(F.when(F.col("label") == 0, F.col("count")).otherwise(0)).alias("clean")).toPandas()
    )
    toxic, clean = np.zeros(PLACES), np.zeros(PLACES)
    toxic[counts["place"]], clean[counts["place"]] = counts["toxic"], counts["clean"]
    scores = word_scores(toxic, clean)
    model = ToxicityModel(scores.astype(np.float32), chance_rate(scores - STEP_COST, clean))
    evidence = materialize(with_evidence(docs, model, doc_id, text))
    curve = (
        evidence.join(F.broadcast(known), F.col("doc_id") == F.col("labelled"))
        .groupBy(F.least(F.round("evidence", 1), F.lit(50.0)).alias("evidence"), "label").count().toPandas()
    )
    share = float(np.average(curve["label"], weights=curve["count"])) if len(curve) else 0.0
    if 0 < share < 1:
        weight = curve["count"].to_numpy(float)
        slope, constant = logistic_fit(curve[["evidence"]].to_numpy(), curve["label"].to_numpy(), weight, 0.1)
        chance = 1 / (1 + F.exp(-(F.least("evidence", F.lit(50.0)) * float(slope) + float(constant))))
    else:
        chance = F.lit(share)
    return evidence.select("doc_id", chance.alias("score"), "passages").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def toxicity_by_document(spark, folder: str) -> DataFrame:
    """Toxicity of every document; each fifth document by checksum is held out from learning."""
    remainder = "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 5"
    scored = score_toxicity(
        read(spark, folder, "documents"), read(spark, folder, "labels"), train=f"{remainder} != 0"
    )
    return scored.select("doc_id", F.expr(f"{remainder} = 0").alias("held_out"), "score", "predicted", "passages")
