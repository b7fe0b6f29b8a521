"""Helpers for running this package's NumPy and Arrow code inside Spark tasks."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.llm.columns import expand_struct
from lapsewatch.sources.package import ship_package

# Target slice size, in bytes for text columns and in elements for array columns.
SLICE_LENGTH = 4 << 20


def with_computed_columns(
    df: DataFrame, source: Column, compute: Callable[[pa.Array], Mapping], schema: str
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to slices of the text or array column `source`.

    Only that column is sent to Python workers. Values are never split, and the slice size bounds task working memory.
    """
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in slices(values):
                yield pa.RecordBatch.from_pydict(
                    compute(chunk), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so that Spark does not inline it into every filter and projection using its result.
    return expand_struct(
        df, F.arrow_udf(process_batches, spark_schema).asNondeterministic()(source)
    )


def slices(values: pa.Array) -> Iterator[pa.Array]:
    """Split an array of texts or lists into consecutive slices of about SLICE_LENGTH bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
        // SLICE_LENGTH
    )
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(values)]
    ):
        yield values[start:end]
