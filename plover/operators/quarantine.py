"""Keeping valid rows while setting malformed ones aside.

A parser returns both halves from one pass of column expressions; callers
decide whether the rejected rows are written, counted or ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Checked:
    """Rows that passed validation and rows set aside, with their reason."""

    good: DataFrame
    bad: DataFrame

    def write_rejects(self, path: str, mode: str = "errorifexists") -> None:
        """Store the set-aside rows as a Parquet table for inspection."""
        self.bad.write.mode(mode).parquet(path)


def split_valid(df: DataFrame, ok, good_cols: list, bad_cols: list, reason) -> Checked:
    """Split ``df`` on the boolean column ``ok``; a null ``ok`` counts as bad."""
    flagged = df.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    good = flagged.where(F.col("_ok")).select(*good_cols)
    bad = flagged.where(~F.col("_ok")).select(*bad_cols, reason.alias("reason"))
    return Checked(good, bad)
