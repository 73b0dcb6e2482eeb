"""Spelling variants equal those of a comparison of all words with all others."""

import random
import re
from collections import Counter

import pytest

from cardwatch.llm import spelling


def near(a, b):
    """True if one letter inserted, removed or replaced turns `a` into `b`."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at:] == b[at + 1 :] or a[at + 1 :] == b[at + 1 :]


def plain_variants(texts, min_letters, min_count, factor):
    lower = str.maketrans(spelling.UPPER, spelling.LOWER)
    n = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= min_letters)
    n = {w: count for w, count in n.items() if count >= min_count}
    around = {w: sorted((v for v in n if near(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] if v and n[v[0]] >= factor * n[w] else None for w, v in around.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((w, form[w], root(w), n[w], len(around[w]), n[form[w]] if form[w] else None) for w in n)


def some_words(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abÀé", k=rng.randint(2, 7))) for _ in range(150)]
    words += ["letters", "Letters", "lettters", "leters", "etters", "letterss", "lettersX", "x" * 70, "x" * 69, "x" * 64, "x" * 65, "x" * 63]
    long = "".join(rng.choices("abc", k=900))
    words += [long, long[:500] + long[501:], long[:20] + "z" + long[20:], long[:899], long[:-1] + "z", "y" + long[1:]]
    return [w for w in words for _ in range(rng.choice((1, 1, 2, 5, 30)))]


@pytest.mark.parametrize("long", [5, 64])
def test_variants_equal_comparing_all_words(spark, long, monkeypatch):
    monkeypatch.setattr(spelling, "LONG", long)
    texts = [" ".join(some_words(i)) for i in (1, 2)] + [None, "", "1,2;--", "Été été ÉTÉ éte été"]
    docs = spark.createDataFrame([(t, "other", 1) for t in texts], "text string, word string, n int")
    found = spelling.spelling_variants(docs, min_letters=3, factor=3)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == plain_variants(texts, 3, 2, 3)


def test_no_table_of_words_is_sent_whole_to_all_tasks(spark, monkeypatch):
    plans = []

    def written(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    write = spelling.written
    monkeypatch.setattr(spelling, "written", written)
    words = spark.createDataFrame([(" ".join(some_words(3)),)], "text string")
    found = spelling.spelling_variants(words, min_letters=3, factor=3)
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def test_very_long_word(spark):
    word = "".join(random.Random(5).choices("abcdefg", k=300_000))
    texts = [(word,)] * 30 + [(word[:1000] + word[1001:],)] * 2
    found = {len(r.word): r for r in spelling.spelling_variants(spark.createDataFrame(texts, "text string")).collect()}
    assert found[299_999].form == found[299_999].root == word and found[300_000].n_near == 1


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
