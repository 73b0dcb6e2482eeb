"""Grouping spelling variants by walking a trie of all words as joins.

The trie is a table of edges, each named by the text read so far with the
letter it adds. A state is a word with one edit made, the node it has reached and the
letters it still has to match. Each level joins the states with the edges and
takes every state one letter further; those that reach the end of a word are
its neighbours.

Of two neighbours one half is equal, so the first edit is only tried in the
second half of a word, once read forwards and once backwards. That keeps the
search in the deep, sparse part of the trie.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.storage import written

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words of at least so many letters are compared by `long_neighbours`, so the trie has few levels.
LONG = 64
#: The two roots of the trie, and the end of each word in it, which sorts before all letters.
FORWARDS, BACKWARDS, END = ">", "<", "."


def sorted_join(left: DataFrame, right: DataFrame, on: Column | str | list[str], how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the words, by sorting them.

    The planner takes tables of edited words for smaller than they are, since
    it does not see how many rows a word is spread over, and would send them
    whole to every task.
    """
    return left.join(right.hint("merge"), on, how)


def word_counts(docs: DataFrame, text: str, min_letters: int, min_count: int) -> DataFrame:
    """Words of the texts, a-z in lower case, and how often they occur."""
    found = F.regexp_extract_all(docs[text], F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    return (
        docs.select(F.explode(found).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
        .groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    )


def both_ways(words: DataFrame) -> DataFrame:
    """Each word forwards and backwards as `path`, between a mark of the direction and END.

    Edits are tried from the place `half` to the place `last`, counted from 0.
    """
    size = F.length("word")
    half = F.floor(size / 2)
    ways = F.array(
        F.struct(F.concat(F.lit(FORWARDS), "word", F.lit(END)).alias("path"), (half + 1).cast("int").alias("half")),
        F.struct(F.concat(F.lit(BACKWARDS), F.reverse("word"), F.lit(END)).alias("path"), (size - half + 1).cast("int").alias("half")),
    )
    return words.select("word", size.alias("last"), F.inline(ways))


def trie_neighbours(words: DataFrame) -> DataFrame:
    """Pairs (word, near) that differ by one letter, each pair once or twice."""
    paths = both_ways(words)
    start = lambda at: F.substring(F.col("path"), F.lit(1), at)
    letter = lambda at: F.substring(F.col("path"), at + 1, F.lit(1))
    rest = lambda at: F.substring(F.col("path"), at + 1, F.lit(LONG + 1))
    # An edge leads from a node to a longer one, so the nodes it leads to stand for all edges.
    edges = written(
        paths.select(F.explode(F.transform(F.sequence("half", F.col("last") + 1), lambda at: start(at + 1))).alias("node")).distinct(),
        "trie-edges",
    )
    # Letters by what stands around them: where a letter was replaced, the one behind it must follow.
    between = paths.select(F.explode(F.transform(
        F.sequence("half", "last"), lambda at: F.struct(F.concat(start(at), letter(at + 1)).alias("around"), letter(at).alias("letter"))
    )).alias("edge")).select("edge.*").distinct()

    tried = paths.select("word", F.explode(F.transform(
        F.sequence("half", "last"),
        lambda at: F.struct(start(at).alias("node"), letter(at).alias("old"), letter(at + 1).alias("next"), rest(at + 2).alias("rest")),
    )).alias("edit")).select("word", "edit.*", F.concat("edit.node", "edit.next").alias("around"))
    # Replacing by a greater letter finds each such pair from one side, and leaving a letter out finds the rest.
    replaced = sorted_join(tried, between, "around").where("letter > old").select("word", F.concat("node", "letter", "next").alias("node"), "rest")
    removed = sorted_join(tried.where("old != next").select("word", F.col("around").alias("node"), "rest"), edges, "node", "left_semi")
    states, found = written(replaced.union(removed.select("word", "node", "rest")), "trie-states"), []
    while not states.isEmpty():
        found.append(states.where("rest = ''").drop("rest"))
        further = states.where("rest != ''").select(
            "word", F.concat("node", F.substring("rest", 1, 1)).alias("node"), F.expr("substring(rest, 2)").alias("rest")
        )
        states = written(sorted_join(further, edges, "node", "left_semi").select("word", "node", "rest"), "trie-states")
    near = F.expr("substring(node, 2, length(node) - 2)")
    ended = reduce(DataFrame.union, found, states.drop("rest"))
    return ended.select("word", F.when(F.col("node").startswith(BACKWARDS), F.reverse(near)).otherwise(near).alias("near"))


def long_neighbours(words: DataFrame) -> DataFrame:
    """Pairs (word, near) of long words that differ by one letter, each pair once or more often.

    Such words are equal once the letter at one place is left out of both, or of
    the longer one. One hash per place finds them in time linear in the letters.
    """

    def shortened(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for mark, word in zip(frame["mark"], frame["word"]):
                codes = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
                powers = np.cumprod(np.full(len(codes), 0x9E3779B97F4A7C15, np.uint64))  # modulo 2^64
                sums = np.cumsum(codes * powers)
                moved = np.cumsum((codes[1:] * powers[:-1])[::-1])[::-1]  # letters behind a gap, one place nearer
                hashes = np.append(sums[-1:], np.append(np.uint64(0), sums[:-1]) + np.append(moved, np.uint64(0)))
                yield pd.DataFrame({"mark": mark, "at": np.arange(-1, len(codes)), "hash": hashes.view(np.int64)})

    marked = words.select(F.xxhash64("word").alias("mark"), "word")
    hashes = written(marked.mapInPandas(shortened, "mark long, at int, hash long"), "shortened-words")
    gaps = hashes.where("at >= 0")
    replaced = gaps.select("at", "hash", F.col("mark").alias("other"))
    whole = hashes.where("at < 0").select("hash", F.col("mark").alias("other"))
    pairs = (
        sorted_join(gaps, replaced, ["at", "hash"]).where("mark < other").select("mark", "other", "at", F.lit(True).alias("both"))
        .union(sorted_join(gaps, whole, "hash").select("mark", "other", "at", F.lit(False)))
        .groupBy("mark", "other", "both").agg(F.min("at").alias("at"))
    )
    without = lambda text: F.concat(F.substring(text, F.lit(1), F.col("at")), F.substring(text, F.col("at") + 2, F.length(text)))
    near = marked.select(F.col("mark").alias("other"), F.col("word").alias("near"))
    return (
        sorted_join(sorted_join(pairs, marked, "mark"), near, "other")
        .where(without("word") == F.when(F.col("both"), without("near")).otherwise(F.col("near"))).select("word", "near")
    )


def neighbours(words: DataFrame) -> DataFrame:
    """Every word with each word that differs by one inserted, removed or replaced letter: (word, near)."""
    size = F.length("word")
    pairs = trie_neighbours(words.where(size <= LONG)).union(long_neighbours(words.where(size >= LONG)))
    return pairs.union(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to, from (word, form).

    Each pass doubles the steps taken. A form is more frequent than its word by a factor, so chains are short and end.
    """
    found = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = found.select(F.col("word").alias("at"), F.col("root").alias("next"))
        moved = written(sorted_join(found, onward, F.col("root") == F.col("at"), "left").select("word", "root", "next"), "roots")
        found = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next IS NOT NULL").isEmpty():
            return found


def spelling_variants(docs: DataFrame, text: str = "text", min_letters: int = 7, min_count: int = 2, factor: int = 10) -> DataFrame:
    """Return word, form, root, n, n_near and form_n for every frequent word of the texts.

    Words are runs of Latin letters, A-Z in lower case, with at least
    `min_letters` letters and `min_count` occurrences, `n`. `n_near` counts the
    words that differ by one inserted, removed or replaced letter. The most
    frequent of them, the first in code-point order of equals, is the word's
    `form` if it occurs at least `factor` times as often. `root` is the last
    form reached from form to form, or the word itself. Null and empty texts
    have no words; repeated rows count again; other columns are ignored.
    """
    if factor < 2:
        raise ValueError("a form must be more frequent than its word")
    words = written(word_counts(docs, text, min_letters, min_count), "words")
    near = sorted_join(neighbours(words.select("word")), words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = F.min(F.struct(-F.col("near_n"), F.col("near")))
    near = near.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n")
    )
    frequent = F.col("form_n") >= factor * F.col("n")
    table = written(
        sorted_join(words, near, "word", "left").select(
            "word", F.when(frequent, F.col("form")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, F.col("form_n")).alias("form_n"),
        ),
        "word-forms",
    )
    return sorted_join(table, roots(table.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
