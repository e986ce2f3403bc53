"""Column expressions over text shared by the operators built from SQL functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inside of a character class: the ASCII blanks that separate words.
BLANK = r"\x20\x09-\x0D"


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it, also inside of lambdas."""
    return F.transform(F.array(value), then)[0]


def words(text: Column) -> Column:
    """Words of ``text`` in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{BLANK}]+"), "")


def hashed(items: Column) -> Column:
    """Hash of every item, which makes runs of them cheap to hash."""
    return F.transform(items, lambda item: F.xxhash64(item))


def runs_of_eight(items: Column) -> Column:
    """Hash of every run of eight hashed ``items``; none if there are fewer. Runs double in length: 2, 4, 8."""

    def doubled(runs: Column, length: int) -> Column:
        return let(runs, lambda r: F.zip_with(r, F.slice(r, length + 1, F.size(r)), lambda a, b: F.xxhash64(a, b)))

    return let(items, lambda x: F.slice(doubled(doubled(doubled(x, 1), 2), 4), F.lit(1), F.greatest(F.size(x) - 7, F.lit(0))))
