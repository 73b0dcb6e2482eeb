"""Evaluate expensive columns once before rows are filtered on them.

Catalyst pushes a filter below the projection that computes its columns and
substitutes the expressions into the condition. For a parsed JSON body that
means one parse per field the condition mentions, and filters get no common
subexpression elimination. Passing the rows through a one-element `inline`
generator keeps the filter above the projection, so every row is parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows and columns, with later filters kept above their computation."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
