"""SentencePiece ids equal those of the library, whole and in chunks."""

from __future__ import annotations

import random

import pytest

from cardwatch.llm import pieces

WORDS = ["the", "tokenization", "Straße", "naïve", "éanmenteux", "12345", "x=1;", "日本語", "\t", "a\nb", "\U0001f600", "▁", "", "", "of"]


@pytest.fixture(scope="module")
def model():
    with open(pieces.model_path(), "rb") as file:
        return pieces.PieceModel(file.read())


def some_texts():
    rng = random.Random(4)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(0, 40))) for _ in range(60)]
    texts += ["".join(rng.choices("abcdefghinorst", k=300)), "a" * 400, " " * 70, "internationalisation" * 12, " x", "x ", "\x00"]
    return texts


def test_chunks_equal_the_library(spark, model):
    texts = some_texts()
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None, texts[0]])], "doc_id long, text string, digest string")
    for chunk in (5, 64):
        got = pieces.encode(rows, pieces.model_path(), chunk=chunk)
        assert got.columns == ["doc_id", "text", "digest", "ids"]
        for row in got.collect():
            assert row.ids == (None if row.text is None else model.library.encode(row.text)), repr(row.text)
        assert got.count() == len(texts) + 2


def test_decoding_gives_the_text_again(spark):
    rows = spark.createDataFrame([(t,) for t in [*some_texts(), None]], "text string")
    back = pieces.decode(pieces.encode(rows, pieces.model_path()), pieces.model_path(), to="back")
    for row in back.collect():
        assert row.back == (None if row.text is None else row.text.replace("▁", " "))


def test_no_rows(spark):
    assert pieces.encode(spark.createDataFrame([], "text string"), pieces.model_path()).count() == 0
