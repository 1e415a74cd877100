"""Expanding combined rows back into their identical copies.

Jobs combine identical rows into one row with a count ``n`` before they
shuffle. Where the output must list every copy, rows are expanded again,
in steps of ``CHUNK`` copies, so that no group of copies, however large,
is ever held in memory as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most copies materialised for one row at a time.
CHUNK = 4096


def expand_copies(df: DataFrame, n: str = "n", chunk: int = CHUNK) -> DataFrame:
    """Each row of ``df`` repeated ``n`` times (the ``n`` column is dropped)."""
    starts = F.sequence(F.lit(0).cast("long"), F.col(n) - 1, F.lit(chunk).cast("long"))
    size = F.least(F.lit(chunk).cast("long"), F.col(n) - F.col("_start")).cast("int")
    return (df.withColumn("_start", F.explode(starts))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), size))).drop("_start", "_copy", n))
