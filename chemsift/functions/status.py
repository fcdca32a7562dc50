"""Job status classes.

The service reports ``COMPLETED``, ``FAILED`` or ``ERROR`` when a job is done;
any other value (``RUNNING``, ``QUEUED``, lower-case spellings, ``UNKNOWN``) is
still pending.  Matching is exact and case-sensitive.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TERMINAL = ("COMPLETED", "FAILED", "ERROR")
FAILURE = ("FAILED", "ERROR")
SUCCESS = "COMPLETED"


def is_terminal(status: Column) -> Column:
    """True for the three terminal statuses, false otherwise (also for NULL)."""
    return F.coalesce(status.isin(*TERMINAL), F.lit(False))


def is_failure(status: Column) -> Column:
    return F.coalesce(status.isin(*FAILURE), F.lit(False))


def is_success(status: Column) -> Column:
    return F.coalesce(status == F.lit(SUCCESS), F.lit(False))
