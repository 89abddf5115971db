"""Text expressions: literal substring tests, position containment keys and
normalisation of roles and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_literal(text: Column | str, fragment: str) -> Column:
    """Case-sensitive substring test in which ``%`` and ``_`` are plain characters.

    ``Column.contains`` compiles to ``StringContains``, which Spark pushes into
    the Parquet scan as a filter.
    """
    return _col(text).contains(F.lit(fragment))


def substrings(text: Column | str) -> Column:
    """Array of every distinct non-empty substring of ``text``, plus ``''``.

    "Position of A contains position P" becomes the equi-join
    ``P = explode(substrings(A))``, so containment between two large sets of
    names is a hash join instead of a nested loop.  Positions are a few
    characters long, so the array stays tiny (n(n+1)/2 entries).
    """
    t = _col(text)
    n = F.length(t)
    per_start = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.transform(
            F.sequence(F.lit(1), F.greatest(n - i + 1, F.lit(1))),
            lambda k: F.substring(t, i, k),
        ),
    )
    return F.array_distinct(F.concat(F.array(F.lit("")), F.flatten(per_start)))


def normalized_role(role: Column | str = "role") -> Column:
    """Chat role trimmed and lower-cased (``' User'`` -> ``'user'``)."""
    return F.lower(F.trim(_col(role)))


def contains_ignore_case(text: Column | str, phrase: Column | str) -> Column:
    """Whether the lower-cased phrase occurs in the lower-cased text.

    An empty phrase occurs in any non-NULL text; a NULL text or phrase gives
    ``False`` rather than NULL, so the result can be counted directly.
    """
    return F.coalesce(F.lower(_col(text)).contains(F.lower(_col(phrase))), F.lit(False))


def bare_name(name: Column | str) -> Column:
    """Name without surrounding white space or trailing ``*`` markers."""
    trimmed = F.regexp_replace(_col(name), r"(?U)^\s+|\s+$", "")
    unstarred = F.regexp_replace(trimmed, r"\*+$", "")
    return F.regexp_replace(unstarred, r"(?U)^\s+|\s+$", "")


def normalized_name(name: Column | str) -> Column:
    """:func:`bare_name` in lower case.  Accents are kept: ``é`` and ``e`` stay different names."""
    return F.lower(bare_name(name))
