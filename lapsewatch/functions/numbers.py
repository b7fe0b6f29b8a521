"""Strict numeric parsing and guards against non-finite values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted numeric formats. A plain cast would also accept padding, "NaN", "1f" and hexadecimal floats.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


def finite_or_null(expression: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(
        f"CASE WHEN abs({expression}) < double('Infinity') THEN {expression} END"
    )


def strict_integer(name: str) -> Column:
    """Parse a string column of optionally signed ASCII digits as a 32-bit integer, or null if invalid."""
    return F.expr(
        f"CASE WHEN {name} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({name} AS INT) END"
    )


def strict_decimal(name: str) -> Column:
    """Parse a string column in decimal or scientific notation as a finite double, or null if invalid."""
    return F.when(
        F.expr(f"{name} RLIKE r'{DECIMAL_PATTERN}'"),
        finite_or_null(f"try_cast({name} AS DOUBLE)"),
    )
