"""Date expressions over the raw text dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_from_text(c) -> Column:
    """Calendar date of an ISO text date; any time part is dropped.

    '' and NULL are missing (NULL). The first ten characters must be a
    ``yyyy-MM-dd`` date; under ANSI mode anything else fails the job instead of
    silently turning into NULL or a guessed date.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.to_date(F.substring(F.nullif(col, F.lit("")), 1, 10), "yyyy-MM-dd")


def month_code(c) -> Column:
    """'yyyy-MM' period code of a date."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")
