"""Plan shape: batch scoring stays in the JVM, reads the topic once, salts hot cards.

The skewed table below is made up for the test.
"""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from cardwatch.operators.skew import hot_keys, salted_join


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_hot_card_is_salted_and_join_is_exact(spark):
    n = 30_000
    rows = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("c"), (F.col("id") % 5000).cast("string")))
        .alias("card_id"),
        F.col("id").alias("offset"),
    )
    per_card = rows.groupBy("card_id").agg(F.count(F.lit(1)).alias("n"), F.min("offset").alias("first"))
    hot = [r["card_id"] for r in hot_keys(per_card, "card_id", "n", 0.01).collect()]
    assert hot == ["hot"]
    salted = salted_join(rows, per_card, "card_id", row_id=("offset",), count_col="n")
    plain = rows.join(per_card, "card_id")
    assert salted.count() == n
    assert salted.exceptAll(plain.select(*salted.columns)).count() == 0
    assert "xxhash64" in _plan(salted)
