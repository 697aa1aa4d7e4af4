"""Let bindings for reusing an intermediate value within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark's subexpression elimination does not apply across conditional branches or inside lambdas,
    so an expensive value such as a parsed document would otherwise be recomputed at every use.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
