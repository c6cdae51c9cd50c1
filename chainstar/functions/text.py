"""Text standardisation expressions.

``F.trim`` removes leading and trailing spaces (U+0020) only, which is the
trimming the cleaning rules ask for: tabs and other white space stay.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = r"[\p{L}\p{M}\p{Nd}]"
_RUNS = rf"{_WORD}+|[^\p{{L}}\p{{M}}\p{{Nd}}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    return F.trim(_col(c))


def lower_trimmed(c) -> Column:
    return F.trim(F.lower(_col(c)))


def upper_trimmed(c) -> Column:
    return F.trim(F.upper(_col(c)))


def title_case(c) -> Column:
    """Upper-case the first character of every run of letters or digits and
    lower-case the rest of the run; any other character separates runs. Combining
    marks belong to their letter, so a second pass changes nothing.

    ``F.initcap`` only starts a word after a space, which would leave
    'Winston-salem'; splitting into runs gives 'Winston-Salem', "Xi'An" and
    'St. Louis'. Works on any script ('łódź' -> 'Łódź'). NULL stays NULL.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(_RUNS), 0)
    cased = F.transform(
        runs,
        lambda run: F.when(
            run.rlike(f"^{_WORD}"),
            F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 1 << 30))),
        ).otherwise(run),
    )
    return F.array_join(cased, "")
