"""Expression types accepted by the operators, and helpers to convert them to columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str | int | float
"""A column, a number, or Spark SQL text such as ``"views"`` or ``"sum(views) / count(*)"``."""


def as_column(value: Expression) -> Column:
    """Convert an expression to a column, parsing strings as Spark SQL."""
    return F.expr(value) if isinstance(value, str) else F.lit(value)


def named(expressions: Mapping[str, Expression]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` and ``agg``."""
    return [
        (
            F.expr(f"{value} AS `{name}`")
            if isinstance(value, str)
            else as_column(value).alias(name)
        )
        for name, value in expressions.items()
    ]
