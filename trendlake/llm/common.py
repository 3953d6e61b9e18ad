"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.session import new_run_folder

# White space as the text operators see it: the space and the characters U+0009 to U+000D.
WHITE_SPACE = " \t\n\x0b\f\r"


def in_slices(batches: Iterator[pd.Series], rows: int = 500) -> Iterator[pd.Series]:
    """Arrow batches in smaller pieces, so that a task holds the results of few texts at a time."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at:at + rows]


def quoted(name: str) -> str:
    """A column name that is taken literally, dots included."""
    return "`" + name.replace("`", "``") + "`"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    This cuts the lineage in a way that survives lost executors, and it gives
    Spark the measured size of the table for choosing its joins.
    """
    folder = new_run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def sheltered(docs: DataFrame, *needed: str) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Reduce ``docs`` to the needed columns and one struct that holds all others.

    Names in the struct can't clash with those an operator adds. The second
    value restores the columns in their old order, without needed ones that
    were dropped since, and appends result columns, which replace input
    columns of the same name.
    """
    others = [c for c in docs.columns if c not in needed]
    rows = docs.select(*needed, *([F.struct(*[docs[quoted(c)] for c in others]).alias("_others")] if others else []))

    def restore(df: DataFrame, *results: str) -> DataFrame:
        hidden = {r.lower() for r in results}
        back = [F.col(c) if c in needed else F.col("_others").getField(c).alias(c)
                for c in docs.columns if c.lower() not in hidden and (c not in needed or c in df.columns)]
        return df.select(*back, *results)

    return rows, restore


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
