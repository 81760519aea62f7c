"""Column-expression helpers shared by the operators. All are built-in Spark expressions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key(c: str | Column) -> Column:
    """Text as a comparison key: trailing spaces do not count, leading spaces and case do."""
    return F.rtrim(col(c))


def key_equals(c: str, value: str) -> Column:
    """`key(c) == value`, plus a redundant prefix test that Parquet can evaluate on row-group
    statistics, so the filter still prunes the scan although it compares trimmed text."""
    return F.col(c).startswith(value) & (key(c) == value)


def recode(c: str | Column, mapping: Iterable[tuple[str, str]]) -> Column:
    """Replace exact values by their mapped value; other values and NULL pass through."""
    source = col(c)
    pairs = list(mapping)
    if not pairs:
        return source
    expr = F.when(source == pairs[0][0], F.lit(pairs[0][1]))
    for old, new in pairs[1:]:
        expr = expr.when(source == old, F.lit(new))
    return expr.otherwise(source)


def contains_any(c: str | Column, substrings: Sequence[str]) -> Column:
    """True when the text contains any of the case-sensitive substrings; NULL text gives NULL."""
    source = col(c)
    return reduce(lambda a, b: a | b, [source.contains(s) for s in substrings])


def like_any(c: str | Column, patterns: Sequence[str]) -> Column:
    """True when the text matches any of the case-sensitive LIKE patterns; NULL text gives NULL."""
    source = col(c)
    return reduce(lambda a, b: a | b, [source.like(p) for p in patterns])


def empty_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(""))


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, a space, last name; a missing part counts as empty text, so no one is ' '."""
    return F.concat(empty_if_null(first), F.lit(" "), empty_if_null(last))


def report_date(as_of: dt.date | str | None) -> Column:
    """The report date as a column: a fixed day, or today's date when the query runs."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def days_between(start: str | Column, end: str | Column) -> Column:
    """Signed count of midnights crossed from `start` to `end` (calendar days, times ignored)."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


# How many rows of a table a summarised row stands for; plain rows lack it and stand for themselves.
WEIGHT = "row_count"


def narrow(df: DataFrame, *columns: str | Column) -> DataFrame:
    """`columns` of plain or summarised rows, with the weight of the latter."""
    return df.select(*columns, *[c for c in df.columns if c == WEIGHT])


def weight(df: DataFrame) -> Column:
    return F.col(WEIGHT) if WEIGHT in df.columns else F.lit(1)


def count_rows(df: DataFrame) -> Column:
    """The number of rows that plain or summarised rows stand for; 0 for none."""
    return F.coalesce(F.sum(WEIGHT), F.lit(0)).cast("long") if WEIGHT in df.columns else F.count(F.lit(1))


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """First `n` rows by `order`, ties broken by every remaining column so the result is stable.

    Spark plans this as a per-partition bounded heap and one merge (TakeOrderedAndProject), so no
    global sort of the input is needed.
    """
    tiebreak = [F.col(c).asc_nulls_first() for c in df.columns]
    return df.orderBy(*order, *tiebreak).limit(n)


def column_names(labels: Sequence[str | None], missing: str = "(none)") -> list[str]:
    """A column name for each label: the label itself, numbered if an earlier one differs only in case."""
    names: list[str] = []
    for label in labels:
        name, n = label if label is not None else missing, 1
        while (name if n == 1 else f"{name} ({n})").lower() in {x.lower() for x in names}:
            n += 1
        names.append(name if n == 1 else f"{name} ({n})")
    return names


def spread_cells(cells: DataFrame, rows: Sequence[str], column: str, value: str, labels: Sequence[str | None]) -> DataFrame:
    """One row per combination of `rows` and one column per label, holding the label's `value` or NULL."""
    picked = [
        F.max(F.when(F.col(column).eqNullSafe(F.lit(label)), F.col(value))).alias(name)
        for label, name in zip(labels, column_names(labels), strict=True)
    ]
    return cells.groupBy(*rows).agg(*picked)
