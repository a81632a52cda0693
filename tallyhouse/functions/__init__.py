"""Column expressions that use only built-in Spark functions, with no Python UDFs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Column names in source files can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` only once by binding it through a single-element array."""
    return F.transform(F.array(expr), func)[0]
