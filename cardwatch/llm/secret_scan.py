"""Secrets in texts: fixed patterns, and strings that look random in a sliding window.

Everything runs as column expressions. Positions count code points and ends are
exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.storage import read

#: Kind, pattern, the group whose length counts, and that length at least.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)

HEX = "0123456789abcdefABCDEF"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
#: Kind, characters of the class, window length, and bits per character from which a window looks random.
CLASSES = (("random_hex", HEX, 20, 3.0), ("random_text", BASE64, 24, 3.9))
#: No secrets: numbers, samples, counted-up alphabets. A match excuses the part between separators that it lies in.
ALLOWED = (r"^[0-9]+$", r"(?i)example|sample|dummy|placeholder", r"(?i)abcdefgh|01234567")

#: Characters of a candidate that part a path or a compound name.
SEPARATORS = "/_=-"

SPANS = "array<struct<start:int,stop:int,value:string>>"


def running(items: Column, start: Column, step: Callable[[Column, Column], Column], block: int = 256) -> Column:
    """The state after each item, where `step` makes the next state from the last one and an item.

    Adding to an array copies it. States are therefore gathered in blocks, and
    the blocks in turn, so that the work stays in proportion to the items.
    """
    def add(states: Column, item: Column) -> Column:
        return F.concat(states, F.array(step(F.element_at(states, -1), item)))

    def add_block(blocks: Column, part: Column) -> Column:
        last = F.element_at(F.element_at(blocks, -1), -1)
        return F.concat(blocks, F.array(F.aggregate(part, F.array(last), add)))

    # As the value of a lambda the items are computed once, not for every block.
    parts = F.flatten(F.transform(F.array(items), lambda whole: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(whole) / block).cast("int")), lambda i: F.slice(whole, i * block + 1, block)
    )))
    # Each block begins with the last state of the one before.
    return F.aggregate(
        parts, F.array(F.array(start)), add_block, lambda blocks: F.flatten(F.transform(blocks, lambda b: F.slice(b, 2, block)))
    )


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Start, stop and `group` of each leftmost non-overlapping match of `pattern`."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), whole.alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def step(last: Column, part: Column) -> Column:
        start = last["stop"] + F.length(part["gap"])
        return F.struct(start.alias("start"), (start + F.length(part["whole"])).alias("stop"), part["value"].alias("value"))

    first = F.struct(F.lit(0).alias("start"), F.lit(0).alias("stop"), F.lit("").alias("value"))
    found = running(F.filter(parts, lambda part: part["whole"].isNotNull()), first, step)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


def highest_entropy(value: Column, alphabet: str, window: int) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of `value`.

    The window moves one character at a time. One count rises and one falls,
    and the sum of c * log2(c) over the counts changes by their terms only.
    """
    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))

    def step(state: Column, pair: Column) -> Column:
        enters, leaves = pair["enters"], pair["leaves"]
        counts = F.transform(
            state["counts"],
            lambda n, i: n + F.when(i + 1 == enters, 1).otherwise(0) - F.when(i + 1 == leaves, 1).otherwise(0),
        )
        more = F.get(state["counts"], enters - 1)
        fewer = F.get(state["counts"], leaves - 1)
        change = F.when(enters == leaves, 0.0).otherwise(
            term(more + 1) - term(more) + F.when(leaves > 0, term(fewer - 1) - term(fewer)).otherwise(0.0)
        )
        total, size = state["total"] + change, state["size"] + 1
        bits = F.when(size >= window, math.log2(window) - total / window).otherwise(F.lit(0.0))
        return F.struct(
            counts.alias("counts"), total.alias("total"), size.alias("size"), F.greatest(state["bits"], bits).alias("bits")
        )

    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(alphabet), c))
    before = F.concat(F.array_repeat(F.lit(0), window), codes)
    pairs = F.filter(
        F.arrays_zip(codes.alias("enters"), before.alias("leaves")), lambda pair: pair["enters"].isNotNull()
    )
    start = F.struct(
        F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("total"), F.lit(0).alias("size"),
        F.lit(0.0).alias("bits"),
    )
    return F.aggregate(pairs, start, step, lambda state: state["bits"])


def random_strings(text: Column, alphabet: str, window: int, bits: float, allowed: tuple[str, ...]) -> Column:
    """Runs of `alphabet` with a window of at least `bits` per character outside the parts that `allowed` explains."""
    runs = matches(text, f"[{alphabet.replace('-', '')}{'-' * ('-' in alphabet)}]{{{window},}}")

    # A part is tried from its start only, so that the search stays linear in long runs.
    known = f"(?<![^{SEPARATORS}])[^{SEPARATORS}]*(?:{'|'.join(f'(?:{pattern})' for pattern in allowed)})[^{SEPARATORS}]*"

    def secret(run: Column) -> Column:
        unexplained = F.split(run["value"], known, -1) if allowed else F.array(run["value"])
        return F.exists(unexplained, lambda piece: highest_entropy(piece, alphabet, window) >= bits)

    return F.filter(runs, secret)


def find_secrets(docs: DataFrame, text: str = "text", to: str = "secrets", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Add `to`: all secrets of a text as an array of (start, rank, kind, stop), in that order.

    Spans of the fixed patterns always stay. A random-looking string is added
    unless it lies within one of them. Null and empty texts have no secrets.
    Other columns and repeated rows pass unchanged; a column named `to` is replaced.
    """
    whole = F.coalesce(docs[text], F.lit(""))

    def named(spans: Column, rank: int, kind: str) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["stop"].alias("stop")
        ))

    fixed = F.concat(*[
        named(F.filter(matches(whole, pattern, group), lambda s: F.length(s["value"]) >= least), rank, kind)
        for rank, (kind, pattern, group, least) in enumerate(PATTERNS)
    ])
    random = F.concat(*[
        named(random_strings(whole, letters, window, bits, allowed), len(PATTERNS) + i, kind)
        for i, (kind, letters, window, bits) in enumerate(CLASSES)
    ])

    def join(both: Column) -> Column:
        # In order of their starts, a random string lies within a fixed one if any fixed one so far reaches its end.
        def reach(last: Column, span: Column) -> Column:
            return F.struct(F.when(span["rank"] < len(PATTERNS), F.greatest(last["reach"], span["stop"])).otherwise(last["reach"]).alias("reach"), span.alias("span"))

        ordered = F.array_sort(F.concat(both["fixed"], both["random"]))
        none = F.struct(F.lit(0).alias("start"), F.lit(0).alias("rank"), F.lit("").alias("kind"), F.lit(0).alias("stop"))
        kept = F.filter(
            running(ordered, F.struct(F.lit(0).alias("reach"), none.alias("span")), reach),
            lambda s: (s["span"]["rank"] < len(PATTERNS)) | (s["reach"] < s["span"]["stop"]),
        )
        return F.transform(kept, lambda s: s["span"])

    # Within a lambda the two arrays are values; outside one, each use would scan the text again.
    joined = F.transform(F.array(F.struct(fixed.alias("fixed"), random.alias("random"))), join)
    return docs.withColumn(to, F.get(joined, F.lit(0)))


def redact(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every secret in `text` by `mask`; overlapping secrets become one mask.

    Null texts stay null, and all rows and other columns stay as they are.
    """
    found = find_secrets(docs.select(F.struct("*").alias("row"), docs[text].alias("text")), "text", "secrets")

    def cut(last: Column, span: Column) -> Column:
        gap = span["start"] - last["at"]
        text_before = F.substring(F.col("text"), last["at"] + 1, F.greatest(gap, F.lit(0)))
        piece = F.when(gap >= 0, F.concat(text_before, F.lit(mask))).otherwise(F.lit(""))
        return F.struct(F.greatest(last["at"], span["stop"]).alias("at"), piece.alias("piece"))

    end = F.array_max(F.transform("secrets", lambda s: s["stop"]))
    pieces = running(F.col("secrets"), F.struct(F.lit(0).alias("at"), F.lit("").alias("piece")), cut)
    clean = F.concat(
        F.array_join(F.transform(pieces, lambda p: p["piece"]), ""), F.substring(F.col("text"), end + 1, F.length("text"))
    )
    clean = F.when(F.size("secrets") > 0, clean).otherwise(F.col("text"))
    return found.select(*[clean.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def secrets_by_document(spark, folder: str) -> DataFrame:
    """Counts of the fixed patterns, a digest of their spans, and all spans, for every document."""
    found = find_secrets(read(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["rank"] < len(PATTERNS))
    as_text = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ","
    )
    counts = [
        F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
        for kind, *_ in PATTERNS
    ]
    return found.select("doc_id", "secrets").select(
        "doc_id", *counts, F.sha2(as_text(base), 256).alias("base_sha256"), as_text(F.col("secrets")).alias("spans")
    )
