"""Persist fitted pipelines as stored tables, so that a partially written model is never loaded."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from lapsewatch.sources.store import StoredTable

_PIPELINE_DIR = "_pipeline"


def save_pipeline(
    pipeline: PipelineModel, metadata_df: DataFrame, table: StoredTable
) -> None:
    """Overwrite the table with the pipeline's metadata and save the pipeline alongside it."""
    table.replace_with(
        metadata_df.write.format("parquet"),
        lambda path: pipeline.save(f"{path}/{_PIPELINE_DIR}"),
    )


def load_pipeline(table: StoredTable) -> PipelineModel:
    """Load the most recently saved pipeline."""
    return PipelineModel.load(f"{table.newest_folder()}/{_PIPELINE_DIR}")
