"""Pass a caller's columns through an operator, regardless of their names.

The columns are packed into one struct, ``original``, to avoid name collisions with the operator's
own columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfward.functions.sql import identifier


def unpack_with_results(
    df: DataFrame, columns: Sequence[str], result_exprs: dict[str, str]
) -> DataFrame:
    """Unpack ``columns`` from ``original`` and add ``result_exprs`` (name to SQL expression).

    A result replaces a column of the same name, ignoring case, since Spark cannot distinguish them.
    """
    passthrough_exprs = {
        (
            name.lower() if name.lower() in result_exprs else name
        ): f"original.{identifier(name)}"
        for name in columns
    }
    return df.selectExpr(
        *(
            f"{expr} AS {identifier(name)}"
            for name, expr in (passthrough_exprs | result_exprs).items()
        )
    )
