"""The fixed 105-slot layout of the member feature vector used by the models."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.encoding import (
    CHANNELS,
    CITY_COUNT,
    MONTH_COUNT,
    PAYMENT_METHOD_COUNT,
    channel_index,
    one_hot,
)
from lapsewatch.sources.schemas import INTERVAL_COLUMNS


class _OneHotBlock(NamedTuple):
    """A block that one-hot encodes a column, with one slot per category code."""

    column: str
    names: tuple[str, ...]
    first_code: int = 1

    def values(self) -> Column:
        return one_hot(self.column, len(self.names), self.first_code)


class _NumericBlock(NamedTuple):
    """A block of numeric columns cast to double, with nulls replaced by 0."""

    names: tuple[str, ...]

    def values(self) -> Column:
        return F.expr(
            f"array({', '.join(f'coalesce(double({name}), 0D)' for name in self.names)})"
        )


class _ReservedBlock(NamedTuple):
    """A block of zeros reserved for future features, so existing slot indices stay stable."""

    names: tuple[str, ...]

    def values(self) -> Column:
        return F.expr(f"array_repeat(0D, {len(self.names)})")


def _make_slot_names(prefix: str, count: int) -> tuple[str, ...]:
    return tuple(f"{prefix}_{number}" for number in range(1, count + 1))


_CITY_BLOCK = _OneHotBlock("city", _make_slot_names("city", CITY_COUNT))
_CHANNEL_BLOCK = _OneHotBlock(
    "channel_index", tuple(f"register_via_{code}" for code in (*CHANNELS, "other")), 0
)
_PAYMENT_METHOD_BLOCK = _OneHotBlock(
    "payment_method_id", _make_slot_names("payment_method", PAYMENT_METHOD_COUNT)
)
_PAYMENT_BLOCK = _NumericBlock(
    ("payment_plan_days", "plan_list_price", "is_auto_renew", "is_cancel")
)
_MONTH_BLOCK = _OneHotBlock(
    "transaction_month", _make_slot_names("transaction_month", MONTH_COUNT)
)
_VECTOR_LAYOUT = (
    _CITY_BLOCK,
    _NumericBlock(("bd",)),
    _CHANNEL_BLOCK,
    _PAYMENT_METHOD_BLOCK,
    _PAYMENT_BLOCK,
    _MONTH_BLOCK,
    _NumericBlock(INTERVAL_COLUMNS),
    _NumericBlock(("total_secs", "log_count")),
    _ReservedBlock(_make_slot_names("reserved", 5)),
)

SLOT_NAMES = tuple(name for block in _VECTOR_LAYOUT for name in block.names)
SLOT_COUNT = len(SLOT_NAMES)
MONTH_SLOTS = tuple(map(SLOT_NAMES.index, _MONTH_BLOCK.names))


def get_slot_indices(column: str) -> list[int]:
    """Return the indices of the slots that encode a feature table column."""
    one_hot_blocks = {
        "city": _CITY_BLOCK,
        "register_via": _CHANNEL_BLOCK,
        "payment_method_id": _PAYMENT_METHOD_BLOCK,
        _MONTH_BLOCK.column: _MONTH_BLOCK,
    }
    names = one_hot_blocks[column].names if column in one_hot_blocks else [column]
    return [SLOT_NAMES.index(name) for name in names]


def with_slots(features: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Add a `slots` array column containing all slot values, followed by any `extra_columns`."""
    blocks = (*_VECTOR_LAYOUT, _NumericBlock(tuple(extra_columns)))
    return (
        features.withColumn("channel_index", channel_index("register_via"))
        .withColumn(
            "slots", F.concat(*(block.values() for block in blocks if block.names))
        )
        .drop("channel_index")
    )


def with_vector(features: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Add a `features` column containing the slots as a dense Spark ML vector."""
    return (
        with_slots(features, extra_columns)
        .withColumn("features", array_to_vector("slots"))
        .drop("slots")
    )


def explode_slots(examples: DataFrame) -> DataFrame:
    """Turn (msno, is_churn, slots) into one row per member and slot."""
    return examples.selectExpr(
        "msno", "is_churn", "posexplode(slots) AS (slot, value)"
    ).select("msno", "slot", "is_churn", "value")


def encode_profiles(members: DataFrame) -> DataFrame:
    """Return each member's one-hot city, raw age, and sign-up channel as both an index and a one-hot array."""
    return members.withColumn("channel_index", channel_index("register_via")).select(
        "msno",
        _CITY_BLOCK.values().alias("city_onehot"),
        F.expr("coalesce(bd, 0) AS age"),
        "channel_index",
        _CHANNEL_BLOCK.values().alias("channel_onehot"),
    )


def encode_transactions(transactions: DataFrame) -> DataFrame:
    """Return each typed transaction's plan, price and flags, with its payment method and month one-hot encoded."""
    return transactions.withColumn(
        "transaction_month", F.month("transaction_date")
    ).select(
        "msno",
        _PAYMENT_METHOD_BLOCK.values().alias("method_onehot"),
        *(F.expr(f"coalesce({name}, 0) AS {name}") for name in _PAYMENT_BLOCK.names),
        _MONTH_BLOCK.values().alias("month_onehot"),
    )
