"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import label_components
from lapsewatch.llm.lookup import lookup_join
from lapsewatch.sources.package import ship_package
from lapsewatch.sources.scratch import materialize

# Maximum number of edges to process in the final single-task step.
MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return (node, component) for a two-column edge list, where `component` is the smallest reachable node id.

    Self-loops and edges with a null endpoint are ignored. Randomised contraction merges each node into the
    node with the lowest hash among itself and its neighbours. On average, each iteration shrinks any graph
    by a constant factor, including path and star graphs (Boegeholz, Brand and Todor, 2020). Once at most
    `task_edges` edges remain, a single task labels the contracted graph.
    """
    ship_package(edges.sparkSession)
    edges = _normalize_edges(edges.toDF("node", "other"))
    contractions = []
    while edges.count() > task_edges:
        endpoints = edges.select(F.array("node", "other").alias("ends"))
        candidates = endpoints.withColumn("node", F.explode("ends")).withColumn(
            "into", F.explode("ends")
        )
        representative = F.min_by(
            "into", F.xxhash64(F.lit(len(contractions)), "into")
        ).alias("into")
        contractions.append(materialize(candidates.groupBy("node").agg(representative)))
        for _ in edges.columns:
            edges = (
                lookup_join(edges, contractions[-1], ["node"])
                .select("other", "into")
                .toDF("node", "other")
            )
        edges = _normalize_edges(edges)

    labels = edges.coalesce(1).mapInArrow(_finished, "node long, component long")
    if not contractions:
        return labels
    for contraction in reversed(contractions):
        joined = lookup_join(
            contraction, materialize(labels.toDF("into", "component")), ["into"]
        )
        labels = joined.select(
            "node", F.coalesce("component", "into").alias("component")
        )
    labels = materialize(labels)
    min_nodes = materialize(
        labels.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    return lookup_join(labels, min_nodes, ["component"]).select(
        "node", F.col("smallest").alias("component")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("node != other").selectExpr(
        "bigint(least(node, other))", "bigint(greatest(node, other))"
    )
    return materialize(ordered.toDF("node", "other").distinct())


def _finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = label_components(len(nodes), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
