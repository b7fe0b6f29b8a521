"""Fixed-width categorical encodings. Widths do not depend on which codes appear in the data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# City and payment method codes range from 1 to these counts.
CITY_COUNT = 22
PAYMENT_METHOD_COUNT = 42
MONTH_COUNT = 12

# Known sign-up channels in one-hot index order. All other values share one extra index.
CHANNELS = (9, 3, 4, 7, 16, 13, 10)


def channel_index(name: str) -> Column:
    """Return the zero-based index of a sign-up channel; unknown codes and nulls map to the last index."""
    when_clauses = " ".join(
        f"WHEN {code} THEN {index}" for index, code in enumerate(CHANNELS)
    )
    return F.expr(f"CASE {name} {when_clauses} ELSE {len(CHANNELS)} END")


def one_hot(name: str, width: int, min_code: int = 1) -> Column:
    """One-hot encode a column as an array of `width` doubles; null and out-of-range codes produce all zeros."""
    max_code = min_code + width - 1
    return F.expr(f"""
        CASE WHEN {name} >= {min_code} AND {name} <= {max_code}
             THEN concat(array_repeat(0D, {name} - {min_code}), array(1D),
                         array_repeat(0D, {max_code} - {name}))
             ELSE array_repeat(0D, {width})
        END""")
