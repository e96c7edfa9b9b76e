"""Helpers for inspecting Spark query plans."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_shuffles(df: DataFrame) -> int:
    """Count the shuffle exchanges in the physical plan."""
    return sum("- Exchange " in line for line in get_physical_plan(df).splitlines())
