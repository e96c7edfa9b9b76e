"""Flags, counts and rates that are well defined on nulls and on empty input."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def row_sum(columns: Iterable[Column | str]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(add, map(_to_column, columns))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, unrounded, or null if ``denominator`` is 0."""
    return F.try_divide(100.0 * _to_column(numerator), denominator)


def total(count: Column | str, where: Column | None = None) -> Column:
    """Sum a count column over rows, optionally filtered by ``where``. Returns 0 if no rows match."""
    return F.coalesce(
        F.sum(count if where is None else F.when(where, _to_column(count))), F.lit(0)
    )


def build_struct(**fields: object) -> Column:
    """Build a struct from named columns and literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_records(records: list[Column]) -> Column:
    """Explode a list of structs into one row per struct, with its fields as columns."""
    return F.inline(F.array(*records))
