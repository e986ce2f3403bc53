"""Column helpers.

Every helper returns a ``Column`` made of built-in expressions, so it stays inside
whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters and digits; everything else is a separator run.
_WORD_OR_SEPARATOR = r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Upper-case the first character of each run of letters and digits, lower-case the rest.

    Any other character, blanks included, ends a word and is kept as is, so
    ``o'venn smith-jones`` becomes ``O'Venn Smith-Jones`` and ``'  kessel'`` keeps
    its blanks. (Spark's ``initcap`` starts words only after spaces.) NULL stays NULL.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(_WORD_OR_SEPARATOR), 1)
    cased = F.transform(runs, lambda r: F.concat(F.upper(F.left(r, F.lit(1))), F.lower(F.substr(r, F.lit(2)))))
    return F.array_join(cased, "")


def ratio(numerator: Column | str, denominator: Column | str, places: int = 4,
          on_zero: Column | None = None, precision: int = 10, positive_only: bool = True) -> Column:
    """``numerator / denominator`` rounded half away from zero, as ``decimal(precision, places)``.

    Returns ``on_zero`` (NULL when not given) unless the denominator is above 0,
    or, with ``positive_only=False``, unless it is non-zero.
    Both sides are first cast to ``decimal(22, 2)`` so the quotient keeps 16
    places before the single rounding step (a quotient of two ``decimal(38, 2)``
    would keep only 6 and round twice).
    """
    num = _col(numerator).cast("decimal(22,2)")
    den = _col(denominator).cast("decimal(22,2)")
    fallback = on_zero if on_zero is not None else F.lit(None)
    value = F.round(num / den, places).try_cast(f"decimal({precision},{places})")
    usable = den > 0 if positive_only else den != 0
    return F.when(usable, value).otherwise(fallback.cast(f"decimal({precision},{places})"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Fractional seconds from ``start`` to ``end`` (negative if ``end`` is earlier); NULL if either is."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Fractional days (86,400 seconds each) from ``start`` to ``end``."""
    return seconds_between(start, end) / F.lit(86_400.0)


def cents_to_dollars(cents: Column | str, scale: int = 2) -> Column:
    """An integer amount in cents as a currency amount ``decimal(21, scale)``, rounded half away from zero."""
    return F.round(_col(cents).cast("decimal(19,0)") / F.lit(100), scale).cast(f"decimal(21,{scale})")


def wall_clock(ts) -> Column:
    """A ``timestamp_ntz`` literal of the wall-clock time ``ts`` (a naive ``datetime``).

    Built from its ISO text, so neither the Python process's zone nor the
    session's zone shifts it.
    """
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")
