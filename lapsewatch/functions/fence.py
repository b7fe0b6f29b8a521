"""A predicate pushdown barrier that prevents filters from repeating expensive parsing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_pushdown_barrier(df: DataFrame, name: str) -> DataFrame:
    """Make downstream filters reuse a computed column instead of re-evaluating its expression.

    Spark pushes a filter below a projection by inlining the projected expression. For a parsed
    column, this does not speed up the scan and re-parses every row once per filter. Exploding a
    single-element array blocks the inlining; filters on other columns are still pushed down.
    """
    return df.withColumn(name, F.expr(f"explode(array({name}))"))
