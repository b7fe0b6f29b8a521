"""Scratch storage for intermediate results that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.sources.folders import resolve_hadoop_path

_temp_folders: ContextVar[list[str]] = ContextVar("short_lived_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="lapsewatch-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/lapsewatch-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Truncate lineage by checkpointing to the shared folder, preserving partitions and their row order."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back.

    This truncates the lineage and gives Spark accurate size statistics: a later join broadcasts the
    result if it is under `spark.sql.autoBroadcastJoinThreshold` and shuffles it otherwise.
    """
    spark = frame.sparkSession
    folder = new_scratch_path(spark)
    frame.write.parquet(folder)
    _temp_folders.get([]).append(folder)
    return spark.read.schema(frame.schema).parquet(folder)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the folders that `materialize` created within this context."""
    created_folders: list[str] = []
    token = _temp_folders.set(created_folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in created_folders:
            file_system, hadoop_path = resolve_hadoop_path(spark, folder)
            file_system.delete(hadoop_path, True)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a model's coefficients, without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
