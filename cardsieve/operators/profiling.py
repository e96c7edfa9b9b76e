"""Profiling of raw exports before cleaning: missing values, new categories and distribution drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.measures import percent, build_struct, total
from cardsieve.functions.text import conformed, strip
from cardsieve.operators.conform import with_parsed_time
from cardsieve.schemas import CATEGORICALS, DOMAINS


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return the null count and null percentage, to two decimals, for each column."""
    counts = [
        build_struct(
            column_name=name,
            total_rows=F.count("*"),
            missing_rows=F.count_if(F.isnull(name)),
        )
        for name in df.columns
    ]
    missing_pct = F.try_divide(
        F.col("missing_rows").cast("decimal(18,0)") * 100, F.col("total_rows")
    )
    profile = df.agg(F.array(*counts).alias("columns")).select(F.inline("columns"))
    return profile.withColumn("missing_pct", missing_pct.cast("decimal(5,2)"))


def _select_by_column_name(expressions: dict[str, Column]) -> Column:
    """Select the expression that matches each unpivoted row's ``column_name``."""
    return F.coalesce(
        *(
            F.when(F.col("column_name") == name, expr)
            for name, expr in expressions.items()
        )
    )


def _count_spellings(raw: DataFrame, group_col: str) -> DataFrame:
    """Count each raw ``spelling`` per ``column_name`` and ``group_col``, and add its conformed ``value``.

    Aggregating first means that conforming runs per distinct spelling rather than per row.
    """
    unpivoted = raw.unpivot([group_col], list(CATEGORICALS), "column_name", "spelling")
    value = _select_by_column_name(
        {name: conformed(name, F.col("spelling")) for name in CATEGORICALS}
    )
    return (
        unpivoted.groupBy(group_col, "column_name", "spelling")
        .count()
        .withColumn("value", value)
    )


def summarize_category_values(raw: DataFrame) -> DataFrame:
    """Return each categorical value's row count, spelling count, first date and whether it is documented."""
    value_stats = (
        _count_spellings(raw, "dt")
        .groupBy("column_name", F.col("value").alias("canonical"))
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct(F.when(F.isnotnull("value"), F.col("spelling"))).alias(
                "spellings"
            ),
            F.min("dt").alias("first_dt"),
        )
    )
    in_domain = _select_by_column_name(
        {name: F.col("canonical").isin(*domain) for name, domain in DOMAINS.items()}
    )
    return value_stats.filter(F.col("spellings") > 0).withColumn("expected", in_domain)


def find_unparsed_timestamp_patterns(raw: DataFrame) -> DataFrame:
    """Count unparseable timestamps by delivery day and pattern (digits masked as 9), with the first example."""
    raw_ts = F.col("transaction_datetime")
    unparsed = with_parsed_time(raw).filter(
        raw_ts.isNotNull() & F.isnull("transaction_ts")
    )
    pattern = F.regexp_replace(strip(raw_ts), "[0-9]", "9").alias("shape")
    return unparsed.groupBy("dt", pattern).agg(
        F.count("*").alias("row_count"), F.min_by(raw_ts, "row_id").alias("example")
    )


def compute_daily_drift(raw: DataFrame) -> DataFrame:
    """Compare each day's categorical distributions with those of all earlier days combined.

    ``distance`` is the total variation distance. Both distributions sum to one, so it equals the
    sum of the positive differences in proportion, and values absent that day need no row. All
    windows run over daily aggregates.
    """

    def prior_days_window(*keys: str):
        return (
            Window.partitionBy(*keys)
            .orderBy("dt")
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    daily_totals = raw.groupBy("dt").agg(F.count("*").alias("day_rows"))
    daily_totals = daily_totals.withColumn(
        "earlier_rows", F.sum("day_rows").over(prior_days_window())
    )
    counts = (
        _count_spellings(raw, "dt")
        .groupBy("dt", "column_name", "value")
        .agg(F.sum("count").alias("count"))
    )
    prior_count = F.coalesce(
        F.sum("count").over(prior_days_window("column_name", "value")), F.lit(0)
    )
    proportion_diff = F.col("count") / F.col("day_rows") - F.col("earlier") / F.col(
        "earlier_rows"
    )
    summaries = (
        counts.withColumn("earlier", prior_count)
        .join(daily_totals, "dt")
        .groupBy("dt", "column_name", "day_rows", "earlier_rows")
        .agg(
            F.least(F.sum(F.greatest(proportion_diff, F.lit(0.0))), F.lit(1.0)).alias(
                "distance"
            ),
            F.count_if(F.isnotnull("value") & (F.col("earlier") == 0)).alias(
                "new_values"
            ),
            total("count", F.isnull("value")).alias("missing"),
        )
    )
    missing_rates = {
        "missing_pct": percent("missing", "day_rows"),
        "earlier_missing_pct": percent(
            F.sum("missing").over(prior_days_window("column_name")), "earlier_rows"
        ),
    }
    drift = summaries.withColumns(missing_rates).dropna(subset=["earlier_rows"])
    return drift.select("dt", "column_name", "distance", "new_values", *missing_rates)


def compute_amount_missingness(raw: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square statistic for amount missingness against each categorical column.

    Imputing a single median is valid only if amounts are missing at random. With two outcomes, a
    value's two cells add up to (missing - n p)**2 / (n p (1 - p)), where p is the overall missing rate.
    """
    with_null_flag = raw.withColumn("no_amount", F.isnull("amount"))
    value_counts = (
        _count_spellings(with_null_flag, "no_amount")
        .groupBy("column_name", "value")
        .agg(
            total("count").alias("rows"),
            total("count", F.col("no_amount")).alias("missing"),
        )
        .withColumn(
            "share",
            with_null_flag.select(F.avg(F.col("no_amount").cast("int"))).scalar(),
        )
    )
    expected = F.col("rows") * F.col("share")
    chi_square_term = F.try_divide(
        (F.col("missing") - expected) ** 2, expected * (1 - F.col("share"))
    )
    all_columns = raw.sparkSession.range(1).select(
        F.explode(F.lit(list(CATEGORICALS))).alias("column_name")
    )
    by_column = value_counts.unionByName(all_columns, allowMissingColumns=True).groupBy(
        "column_name"
    )
    return by_column.agg(
        F.count("rows").alias("distinct_values"),
        F.sum(chi_square_term).alias("chi_square"),
        (F.count("rows") - 1).alias("degrees_of_freedom"),
    )
