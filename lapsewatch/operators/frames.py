"""Helpers for combining and reshaping DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def aggregate_rows(df: DataFrame, row_specs: Iterable[Mapping[str, str]]) -> DataFrame:
    """Compute one report row per spec in a single pass over `df`, even if it is empty.

    Each spec maps output column names to SQL literals or aggregate expressions.
    """
    structs = (
        f"struct({', '.join(f'{expr} AS {name}' for name, expr in spec.items())})"
        for spec in row_specs
    )
    return df.selectExpr(f"array({', '.join(structs)}) AS report").selectExpr(
        "inline(report)"
    )
