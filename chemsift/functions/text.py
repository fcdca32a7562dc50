"""Text cleaning expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing Unicode white space: spaces, tabs, CR, LF, no-break spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` keeps tabs and NBSP)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def blank_to_null(col: Column) -> Column:
    """NULL for NULL or text that is empty after stripping, else the text as given."""
    return F.when(F.length(strip_unicode(col)) > 0, col)


def slug(name: str) -> str:
    """Column name of a property: ``/`` is not allowed in a column name, so it becomes ``_``."""
    return name.replace("/", "_")
