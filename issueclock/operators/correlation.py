"""Exact Pearson and Spearman correlations between repository stars and issue resolution time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from issueclock.operators import skew

_GLOBAL_SCOPE = "named_struct('scope', 'all', 'language', STRING(NULL))"
_LANGUAGE_SCOPE = "named_struct('scope', 'language', 'language', language)"


def stars_duration_correlation(issues: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman coefficients for ``scope`` 'all' and each 'language'.

    Coefficients are null if either variable is constant. Issues are aggregated to counts per
    (stars, duration) pair in one scan. Ranks are computed from each variable's value counts and
    joined back, which avoids sorting individual issues.
    """
    populations = (
        f"array({_GLOBAL_SCOPE}, IF(language IS NULL, NULL, {_LANGUAGE_SCOPE}))"
    )
    pair_counts = (
        issues.filter("stars IS NOT NULL AND duration IS NOT NULL")
        .groupBy("language", "stars", "duration")
        .agg(expr("count(*) AS n"))
        .selectExpr(f"explode({populations}) AS population", "stars", "duration", "n")
        .filter("population IS NOT NULL")
    )
    # Only stars need bucketing: their cardinality is unbounded, while the date range limits durations.
    stars = _centre_values_and_ranks(
        skew.with_integer_buckets(_value_counts(pair_counts, "stars"), "stars"), "stars"
    )
    durations = _centre_values_and_ranks(
        _value_counts(pair_counts, "duration"), "duration"
    )
    # A zero-weight row keeps scope 'all' in the result when no issue has both values.
    placeholder = issues.sparkSession.sql(
        f"SELECT {_GLOBAL_SCOPE} AS population, 0L AS n"
    )
    return (
        pair_counts.join(stars, ["population", "stars"])
        .join(durations, ["population", "duration"])
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy("population.scope", "population.language")
        .agg(
            expr("sum(n) AS issue_count"),
            _correlation("stars_offset", "duration_offset").alias("pearson"),
            _correlation("stars_rank", "duration_rank").alias("spearman"),
        )
        # Centred ranks are exact, so a null Spearman reliably indicates a constant variable.
        .withColumn("pearson", expr("IF(spearman IS NULL, NULL, pearson)"))
    )


def _value_counts(pair_counts: DataFrame, value_col: str) -> DataFrame:
    counts = pair_counts.groupBy("population", value_col).agg(expr("sum(n) AS n"))
    return counts.selectExpr("*", f"DOUBLE(n) * {value_col} AS mass")


def _centre_values_and_ranks(counts: DataFrame, value_col: str) -> DataFrame:
    """Mean-centre each value and its tie-averaged rank within its population."""
    return skew.running_totals(
        counts, ["population"], value_col, ["n", "mass"]
    ).selectExpr(
        "population",
        value_col,
        f"{value_col} - mass_total / n_total AS {value_col}_offset",
        f"n_before + (n - n_total) / 2 AS {value_col}_rank",
    )


def _correlation(x: str, y: str) -> Column:
    """Return the weighted correlation of two centred columns."""
    denominator = f"sqrt(sum(n * {x} * {x}) * sum(n * {y} * {y}))"
    return expr(f"try_divide(sum(n * {x} * {y}), {denominator})")
