"""Rounding rules for fractional demand."""

# Quantities have six decimal places of precision. Values below this threshold round to zero or
# less, so floating-point error cannot shift a stockout by a day or an order by a unit.
ROUNDING_EPSILON = "5e-7D"


def round_quantity(quantity: str) -> str:
    """Round a quantity to six decimal places, using floating-point arithmetic for speed."""
    return f"(rint(({quantity}) * 1e6D) / 1e6D)"


def truncate_quantity(quantity: str) -> str:
    """Round a quantity to six decimal places, then truncate it to an integer."""
    return f"CAST({round_quantity(quantity)} AS BIGINT)"


def whole_units(quantity: str) -> str:
    """Truncate to whole units, rounding values between 0 and 1 up so slow sellers still restock."""
    rounded = round_quantity(quantity)
    return f"if({rounded} > 0 AND {rounded} < 1, 1L, {truncate_quantity(quantity)})"


def sum_whole_units(array: str, element: str, quantity: str) -> str:
    """Sum ``quantity`` over each ``element`` of an array and convert the total to whole units."""
    merge_lambda = f"(units, {element}) -> units + {quantity}"
    return f"aggregate({array}, 0D, {merge_lambda}, units -> {whole_units('units')})"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Divide and round to two decimal places.

    Returns 0 if either operand is null or the numerator is 0. Otherwise, division by zero
    returns null.
    """
    return f"""CASE
        WHEN {numerator} IS NULL OR {denominator} IS NULL OR {numerator} = 0 THEN 0D
        ELSE rint(try_divide({numerator}, {denominator}) * 100) / 100 END"""


def overlap_length(start_a: str, end_a: str, start_b: str, end_b: str) -> str:
    """Return the length of the overlap between two half-open intervals."""
    return f"greatest(0, least({end_a}, {end_b}) - greatest({start_a}, {start_b}))"
