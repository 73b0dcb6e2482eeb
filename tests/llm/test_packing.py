"""Packing: best fit against a plain search, ids against the tokenizer, and gapless sequences."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardwatch.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_best_fit(sizes, window):
    """Windows filled by comparing all open ones for each item."""
    free = []
    for size in sorted(sizes, reverse=True):
        fitting = [i for i, f in enumerate(free) if f >= size]
        if fitting:
            free[min(fitting, key=lambda i: free[i])] -= size
        else:
            free.append(window - size)
    return sorted(free)


@pytest.mark.parametrize("window", [1, 7, 64, 100])
def test_best_fit_equals_plain_search(window):
    sizes = np.random.default_rng(window).integers(1, window + 1, 300).tolist()
    windows = packing.best_fit(sizes, window)
    assert sorted(i for items in windows for i in items) == list(range(300))
    assert sorted(window - sum(sizes[i] for i in items) for items in windows) == plain_best_fit(sizes, window)


def test_sequences_hold_every_token_once_and_need_little_padding():
    sizes = [0, 1, 63, 64, 65, 1000, 3, 3, 3, 20, 41]
    packed = list(packing.sequences(sizes, 64))
    seen = sorted((doc, at) for pieces in packed for doc, start, length in pieces for at in range(start, start + length))
    assert seen == [(doc, at) for doc, size in enumerate(sizes) for at in range(size)]
    filled = [sum(p[2] for p in pieces) for pieces in packed]
    assert all(n in (1, 2, 4, 8, 16, 32, 63, 64) for n in filled)


TEXTS = [
    None, "", "  \n ", "One two, THREE%%% one", "a b\x1cc\x85d ë ̈f", "It's Ö ö İİ H̱",
    "<|endoftext|> x<|ENDOFTEXT|>y <|startoftext|>", "漢字 かな 한글 🙂🙂", "x" * 5000, "0123 word\t" * 3000,
]


@pytest.mark.parametrize("remembered, part", [(500_000, 500), (3, 1)])
def test_ids_equal_the_tokenizer(remembered, part, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(packing, "REMEMBERED", remembered)
    with open(FILE, "rb") as file:
        words = packing.WordIds(file.read())
    texts = TEXTS * 2
    found = [ids.tolist() for at in range(0, len(texts), part) for ids in words.encode(pa.array(texts[at : at + part], pa.string()))]
    assert found == [e.ids for e in Tokenizer.from_file(FILE).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_a_word_is_tokenised_once_whatever_marks_follow_it():
    import pyarrow as pa

    with open(FILE, "rb") as file:
        words = packing.WordIds(file.read())
    words.encode(pa.array(["one one, one. two! two, two."]))
    assert sorted(words.number) == ["!", ",", ".", "one", "two"]


def test_ids_of_drawn_texts_equal_the_tokenizer():
    """Marks beside letters, digits, combining characters and special tokens."""
    import pyarrow as pa

    parts = [*"aZé9'’,.!|<=>~`\\ \t\u0338\u0307\u0331", "'s", "'LL", "İ", "<|endoftext|>", "endoftext", "don't", "…"]
    draw = np.random.default_rng(7)
    texts = ["".join(draw.choice(parts, 12)) for _ in range(5000)]
    with open(FILE, "rb") as file:
        found = packing.WordIds(file.read()).encode(pa.array(texts))
    assert [ids.tolist() for ids in found] == [e.ids for e in Tokenizer.from_file(FILE).encode_batch(texts, add_special_tokens=False)]


def test_packed_table(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "extra"), (None, "no id", "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string").repartition(2)
    pieces = packing.pack(docs, FILE, end_id=1, window=256, group=2000).withColumn("crc", packing.ids_crc32("ids")).toPandas()
    tokens = Tokenizer.from_file(FILE)
    assert set(pieces["doc_id"].dropna()) == set(range(len(TEXTS))) and pieces["doc_id"].isna().any()
    for number, text in enumerate(TEXTS):
        whole = tokens.encode(text or "", add_special_tokens=False).ids + [1]
        own = pieces[pieces["doc_id"] == number].sort_values("start", kind="stable")
        assert (own["doc_tokens"] == len(whole)).all() and own["length"].sum() == len(whole) * (2 if number == 3 else 1)
        assert all(whole[s : s + n] == list(ids) for s, n, ids in zip(own["start"], own["length"], own["ids"]))
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *np.cumsum(sequence["length"])[:-1]]
        assert sequence["length"].sum() <= 256


def test_packing_an_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), FILE, end_id=1).count() == 0
