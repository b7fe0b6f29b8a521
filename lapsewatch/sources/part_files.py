"""Read and write interval features as headerless CSV part files: the member id, then the nine values."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.sources.schemas import INTERVAL_COLUMNS
from lapsewatch.sources.store import StoredTable, load_parts

_SCHEMA = ", ".join(["msno string", *(f"{name} double" for name in INTERVAL_COLUMNS)])

# Ids must match exactly, so whitespace is preserved, and ids with a comma, quote or line break are quoted.
_CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "escape": '"',
    "lineSep": "\n",
}


def write_interval_parts(features_df: DataFrame, table: StoredTable) -> str:
    """Replace the table's part files, and return the output folder."""
    return table.replace_with(
        features_df.select("msno", *INTERVAL_COLUMNS)
        .write.format("csv")
        .options(**_CSV_OPTIONS)
    )


def read_interval_parts(spark: SparkSession, path: str) -> DataFrame:
    """Read interval features from a table written by `write_interval_parts`, or from a glob pattern."""
    reader = (
        spark.read.format("csv")
        .schema(_SCHEMA)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    )
    return load_parts(spark, reader, path).fillna({"msno": ""})
