"""Field checks for data-quality passes.

A value is non-empty when it is present and has at least one character (white
space counts). It is all digits when it is one or more ASCII digits 0-9 and
nothing else, of any length: signs, dots, other scripts' digits and a trailing
line break fail. Null fails both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more ASCII digits, anchored at the true start and end of the text
# (``$`` would also match before a final line break).
DIGITS_PATTERN = r"\A[0-9]+\z"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def non_empty(c: Column | str) -> Column:
    return F.coalesce(F.length(_col(c)) > 0, F.lit(False))


def all_digits(c: Column | str) -> Column:
    return F.coalesce(_col(c).rlike(DIGITS_PATTERN), F.lit(False))
