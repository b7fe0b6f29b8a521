"""Running model jobs, and redoing their arithmetic in NumPy."""

from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd

from lapsewatch.concurrency import run_concurrently
from lapsewatch.operators.slots import SLOT_COUNT
from lapsewatch.plans import features_sql
from lapsewatch.sources.store import Store
from tests.support import make_log_row, run_sql, make_transaction_row, write_tables


def run_jobs(spark, source: str, jobs: list, output: Store) -> dict:
    """Each job's result. A job that stores tables gets a folder of its own name."""

    def run(job) -> pd.DataFrame:
        options = (
            {"output_dir": f"{output.path}/{job.__name__}"}
            if "output_dir" in job.__annotations__
            else {}
        )
        return job(spark, source, **options).toArrow().to_pandas()

    return dict(
        zip(
            jobs,
            run_concurrently(spark, [partial(run, job) for job in jobs]),
            strict=True,
        )
    )


def query_to_pandas(source: str, sql: str) -> pd.DataFrame:
    return run_sql(source, sql).to_pandas()


def load_examples(source: str) -> tuple[np.ndarray, pd.DataFrame]:
    """The slot matrix, and the members with label and split, both in order of id."""
    members = (
        query_to_pandas(source, features_sql.MEMBER_SPLITS)
        .set_index("msno")
        .sort_index()
    )
    listed = query_to_pandas(source, features_sql.NONZERO_SLOTS)
    slots = np.zeros((len(members), SLOT_COUNT))
    slots[members.index.get_indexer(listed.msno), listed.slot] = listed.value
    return slots, members


def write_minimal_tables(folder: Path, labels: list[int]) -> str:
    """Tables of members who differ only in their age and label."""
    ids = [f"m{number}" for number in range(len(labels))]
    return write_tables(
        folder,
        churn_labels=zip(ids, labels, strict=True),
        members=[(msno, 1, age, None, 9) for age, msno in enumerate(ids)],
        member_transactions=[
            make_transaction_row(msno, "20170201", "20170303") for msno in ids
        ],
        user_logs=[make_log_row(msno, "20170202") for msno in ids],
    )


def standardize(
    slots: np.ndarray, center: np.ndarray, spread: np.ndarray
) -> np.ndarray:
    return np.divide(slots - center, spread, out=np.zeros_like(slots), where=spread > 0)


def hinge_lower_bound(signed: np.ndarray, shares: np.ndarray, sweeps: int) -> float:
    """Any feasible point of the SVM's dual problem bounds its least possible objective from below."""
    duals = np.zeros(len(signed))
    primal = np.zeros(SLOT_COUNT)
    for row in np.random.default_rng(0).integers(
        len(signed), size=sweeps * len(signed)
    ):
        step = 0.01 * (1 - signed[row] @ primal) / (signed[row] @ signed[row])
        step = min(max(duals[row] + step, 0), shares[row]) - duals[row]
        duals[row] += step
        primal += step * signed[row] / 0.01
    return duals.sum() - 0.005 * primal @ primal


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    churned = labels.sum()
    retained = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - churned * (churned + 1) / 2) / (
        churned * retained
    )


def mean_recall(labels, predictions) -> float:
    return (
        np.mean(predictions[labels == 1] == 1) + np.mean(predictions[labels == 0] == 0)
    ) / 2


def predict_from_rules(
    rules: pd.DataFrame, slots: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Send the examples through one tree's rules, checking every node's counts, and return the predictions."""
    nodes = {node.node_id: node for node in rules.itertuples()}
    predictions = np.full(len(slots), -1)

    def visit(node_id: int, here: np.ndarray) -> None:
        node = nodes.pop(node_id)
        assert node_id < 64 and (node.member_count, node.churned) == (
            here.sum(),
            labels[here].sum(),
        )
        if pd.isna(node.slot):
            predictions[here] = node.prediction
            return
        values = slots[:, int(node.slot)]
        assert pd.isna(node.prediction) and pd.isna(node.threshold) != (
            node.left_values is None
        )
        left = (
            values <= node.threshold
            if node.left_values is None
            else np.isin(values, node.left_values)
        )
        visit(2 * node_id, here & left)
        visit(2 * node_id + 1, here & ~left)

    visit(1, np.ones(len(slots), dtype=bool))
    assert not nodes
    return predictions
