"""Read and write LIBSVM text: the label, then index:value for each non-zero feature, with one-based indices."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.sources.store import StoredTable, load_parts


def write_libsvm(examples_df: DataFrame, table: StoredTable) -> str:
    """Replace the table with one LIBSVM line per (is_churn, slots) row, and return the output folder.

    Spark's built-in LIBSVM writer would format the label as a double and include a dense vector's zeros.
    """
    entries_sql = "transform(slots, (value, slot) -> if(value != 0, concat(slot + 1, ':', value), NULL))"
    lines_df = examples_df.selectExpr(
        f"concat_ws(' ', string(is_churn), {entries_sql})"
    )
    return table.replace_with(lines_df.write.format("text"))


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """Read (is_churn, slots) from a table written by `write_libsvm`, or from a glob pattern.

    Any positive label is treated as churn, so +1/-1 labels are also supported.
    """
    df = load_parts(
        spark, spark.read.format("libsvm").option("numFeatures", num_features), path
    )
    return df.select(
        F.expr("int(label > 0) AS is_churn"), vector_to_array("features").alias("slots")
    )
