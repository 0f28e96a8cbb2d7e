"""Writers: tab-separated text, single-file reports and Parquet tables.

Text output renders every column as text (arrays joined by commas, nulls as
empty text) so that no field disappears, then joins the fields by tabs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, T.ArrayType):
        text = F.array_join(F.transform(col, lambda x: x.cast("string")), ",")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def tab_lines(df: DataFrame) -> DataFrame:
    """One ``value`` text column: the row's fields joined by tabs."""
    return df.select(F.concat_ws("\t", *[_as_text(df, c) for c in df.columns]).alias("value"))


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Tab-separated lines with no header, one file per partition.

    ``mode='errorifexists'`` (the default) refuses to touch existing output;
    ``'overwrite'`` replaces it.
    """
    tab_lines(df).write.mode(mode).text(path)


def write_single_file(df: DataFrame, path: str, order_by: list, mode: str = "errorifexists") -> None:
    """A ranked report as one tab-separated file, rows in ``order_by`` order.

    Only for results of bounded size (top-k reports): the rows are gathered
    into one partition.
    """
    ordered = df.repartition(1).sortWithinPartitions(*order_by)
    tab_lines(ordered).write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """A Parquet table."""
    df.write.mode(mode).parquet(path)
