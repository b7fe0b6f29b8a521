"""Unsupervised preprocessing: feature standardization and principal component analysis (PCA)."""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import PCA, PCAModel, StandardScaler, StandardScalerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators.slots import SLOT_NAMES
from lapsewatch.sources.scratch import create_small_dataframe

COMPONENTS = 10


def fit_scaler(df: DataFrame) -> StandardScalerModel:
    """Fit a scaler from `features` to `scaled`, with zero mean and unit sample variance. Constant slots become 0."""
    return StandardScaler(
        inputCol="features", outputCol="scaled", withMean=True, withStd=True
    ).fit(df)


def fit_pca(scaled_df: DataFrame, num_components: int = COMPONENTS) -> PCAModel:
    """Fit a PCA model that projects `scaled` onto its leading principal `components`."""
    return PCA(inputCol="scaled", outputCol="components", k=num_components).fit(
        scaled_df
    )


def scaled_values(pipeline: PipelineModel, df: DataFrame) -> DataFrame:
    """Return one row per member and feature slot with its standardized value."""
    return pipeline.transform(df).select(
        "msno", F.posexplode(vector_to_array("scaled")).alias("slot", "scaled")
    )


def component_scores(pipeline: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a scaler and PCA pipeline, returning one row per member and principal component."""
    scaler, pca = pipeline.stages
    # Each non-constant feature has unit variance after scaling, so their count equals the total variance.
    eigenvalues = np.nan_to_num(pca.explainedVariance.toArray()) * np.count_nonzero(
        scaler.std.toArray()
    )
    return (
        pipeline.transform(df)
        .select(
            "msno",
            F.posexplode(vector_to_array("components")).alias("position", "score"),
        )
        .select(
            "msno",
            F.expr("position + 1 AS component"),
            "score",
            F.get(F.lit(eigenvalues.tolist()), "position").alias("eigenvalue"),
        )
    )


def describe_scaler(spark: SparkSession, scaler: StandardScalerModel) -> DataFrame:
    """Return the mean and sample standard deviation of each feature slot."""
    slot_stats = zip(
        SLOT_NAMES,
        scaler.mean.toArray().tolist(),
        scaler.std.toArray().tolist(),
        strict=True,
    )
    rows = [(slot, *values) for slot, values in enumerate(slot_stats)]
    return create_small_dataframe(
        spark, rows, "slot int, slot_name string, mean double, deviation double"
    )


def describe_components(spark: SparkSession, pca: PCAModel) -> DataFrame:
    """Return the loading of each feature slot on each principal component."""
    rows = [
        (component_index + 1, slot, SLOT_NAMES[slot], float(loading))
        for (slot, component_index), loading in np.ndenumerate(pca.pc.toArray())
    ]
    return create_small_dataframe(
        spark, rows, "component int, slot int, slot_name string, loading double"
    )
