"""Column reference helpers, including quoting for names with dots or other special characters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots aren't parsed as struct field access."""
    return "`" + name.replace("`", "``") + "`"
