"""Export fitted trees as human-readable decision rules.

The root is node 1, and node n has children 2n (left) and 2n + 1 (right). At a split, values that are
at most `threshold` (continuous) or in `left_values` (categorical) go left; all others go right.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.ml.classification import (
    ClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import VectorIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.models.classifiers import ChurnModel
from lapsewatch.operators.slots import SLOT_COUNT, SLOT_NAMES
from lapsewatch.sources.scratch import create_small_dataframe
from lapsewatch.sources.store import StoredTable

# Spark ML exposes tree structure to Python only as a debug string, which lists the nodes in preorder.
_NODE_LINE = re.compile(
    r"If \(feature (?P<slot>\d+) (?:<= (?P<threshold>\S+)|in \{(?P<categories>[^}]*)\})\)|Predict: (?P<index>\S+)"
)
_NODE_SCHEMA = (
    "tree_no int, node_id int, leaves array<int>, slot int, threshold double, left_values array<double>,"
    " prediction int"
)


class Node(NamedTuple):
    """A split or leaf node. `leaves` holds the model's indices of the leaves in this node's subtree."""

    tree_no: int
    node_id: int
    leaves: list[int]
    slot: int | None = None
    threshold: float | None = None
    left_values: list[float] | None = None
    prediction: int | None = None


def extract_tree_nodes(
    spark: SparkSession, model: ChurnModel, trees: int = 1
) -> list[Node]:
    """Return the nodes of a tree or forest fitted on all feature slots.

    A single-class model is represented as `trees` single-leaf trees.
    """
    classifier = model.stage(ClassificationModel)
    if classifier is None:
        prediction = model.score(spark.range(1)).first().prediction
        return [
            Node(tree_no, 1, [0], prediction=prediction) for tree_no in range(trees)
        ]
    category_maps = model.stage(VectorIndexerModel).categoryMaps
    tree_models = (
        classifier.trees
        if isinstance(classifier, RandomForestClassificationModel)
        else [classifier]
    )
    return [
        node
        for tree_no, tree in enumerate(tree_models)
        for node in _parse_tree(
            tree_no, tree.toDebugString, category_maps, model.labels
        )
    ]


def build_rule_table(
    model: ChurnModel, nodes: Sequence[Node], examples_df: DataFrame
) -> DataFrame:
    """Return one row per node with the number of examples and churners that reach it.

    Examples are first aggregated by leaf, so the broadcast side has at most one row per leaf.
    """
    leaf_counts_df = (
        _predict_leaves(model, examples_df, trees=nodes[-1].tree_no + 1)
        .groupBy("tree_no", "leaf")
        .agg(F.count("*").alias("member_count"), F.sum("is_churn").alias("churned"))
    )
    return (
        create_small_dataframe(examples_df.sparkSession, nodes, _NODE_SCHEMA)
        .withColumn("leaf", F.explode("leaves"))
        .join(F.broadcast(leaf_counts_df), ["tree_no", "leaf"], "left")
        .groupBy("tree_no", "node_id", "slot", "threshold", "left_values", "prediction")
        .agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("member_count", "churned")
            )
        )
    )


def format_rules(nodes: Sequence[Node], slot_names: Sequence[str]) -> list[str]:
    """Format the rules as indented if/else lines using the feature slot names."""
    nodes_by_id = {(node.tree_no, node.node_id): node for node in nodes}

    def format_subtree(tree_no: int, node_id: int) -> Iterator[str]:
        node = nodes_by_id[tree_no, node_id]
        indent = "  " * node_id.bit_length()
        if node.slot is None:
            yield f"{indent}predict {'churn' if node.prediction else 'retention'}"
            return
        condition = (
            f"<= {node.threshold}"
            if node.left_values is None
            else f"in {node.left_values}"
        )
        yield f"{indent}if {slot_names[node.slot]} {condition}:"
        yield from format_subtree(tree_no, 2 * node_id)
        yield f"{indent}else:"
        yield from format_subtree(tree_no, 2 * node_id + 1)

    tree_numbers = sorted({node.tree_no for node in nodes})
    return [
        line
        for tree_no in tree_numbers
        for line in (f"tree {tree_no}:", *format_subtree(tree_no, 1))
    ]


def write_rule_text(
    nodes: Sequence[Node], slot_names: Sequence[str], table: StoredTable
) -> str:
    """Overwrite the table with a single text file of the rules and return its directory."""
    text_df = create_small_dataframe(
        table.spark, [("\n".join(format_rules(nodes, slot_names)),)], "value string"
    )
    return table.replace_with(text_df.write.format("text"))


def slot_importance(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Rank slots by impurity-based feature importance, with the number of splits and trees that use each."""
    classifier = model.stage(ClassificationModel)
    importances = (
        classifier.featureImportances.toArray().tolist()
        if classifier
        else [0.0] * SLOT_COUNT
    )
    nodes = extract_tree_nodes(spark, model)
    split_counts = Counter(node.slot for node in nodes)
    tree_counts = Counter(
        slot for slot, _ in {(node.slot, node.tree_no) for node in nodes}
    )
    ranked_slots = sorted(range(SLOT_COUNT), key=lambda slot: -importances[slot])
    rows = [
        (
            rank,
            slot,
            SLOT_NAMES[slot],
            importances[slot],
            split_counts[slot],
            tree_counts[slot],
        )
        for rank, slot in enumerate(ranked_slots, start=1)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "place int, slot int, slot_name string, importance double, split_count int, tree_count int",
    )


def _parse_tree(
    tree_no: int,
    text: str,
    category_maps: dict[int, dict[float, int]],
    labels: list[int],
) -> list[Node]:
    matches = _NODE_LINE.finditer(text)
    leaf_indices = count()
    nodes = []

    def parse_subtree(node_id: int) -> list[int]:
        match = next(matches)
        if match["index"]:
            leaves = [next(leaf_indices)]
            rule = {"prediction": labels[int(float(match["index"]))]}
        else:
            slot = int(match["slot"])
            children = [2 * node_id, 2 * node_id + 1]
            if match["threshold"]:
                rule = {"slot": slot, "threshold": float(match["threshold"])}
            else:
                left = {int(float(index)) for index in match["categories"].split(",")}
                categories = category_maps[slot]
                # Spark routes unseen values to the branch with more categories, or to the right on a tie.
                # Unseen values cannot be enumerated, so their branch must be shown as the right (else) branch.
                if 2 * len(left) > len(categories):
                    left = set(categories.values()) - left
                    children.reverse()
                rule = {
                    "slot": slot,
                    "left_values": sorted(
                        value for value in categories if categories[value] in left
                    ),
                }
            leaves = [leaf for child in children for leaf in parse_subtree(child)]
        nodes.append(Node(tree_no, node_id, leaves, **rule))
        return leaves

    parse_subtree(1)
    return sorted(nodes)


def _predict_leaves(model: ChurnModel, examples_df: DataFrame, trees: int) -> DataFrame:
    """Return one row per example and tree with the predicted leaf index."""
    classifier = model.stage(ClassificationModel)
    if classifier is None:
        leaves = F.array_repeat(F.lit(0), trees)
    elif isinstance(classifier, RandomForestClassificationModel):
        leaves = vector_to_array("leaf")
    else:
        leaves = F.array("leaf")
    return model.pipeline.transform(examples_df).select(
        "is_churn", F.posexplode(leaves.cast("array<int>")).alias("tree_no", "leaf")
    )
