"""Exact quantiles and box plots (Tukey, 1977), computed from value counts."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from issueclock.operators import skew

WHISKER_IQR_MULTIPLIER = 1.5

# The sketch's rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4000


@dataclass(frozen=True)
class BoxPlot:
    """A box plot of an integer ``value`` column, with one box per ``group``.

    Set ``few_values`` when the column has bounded cardinality, such as durations in calendar days.
    Otherwise each group's values are bucketed across tasks.
    """

    name: str
    group: str
    value: str
    few_values: bool = False

    def points(self, issues: DataFrame, *keep_cols: str) -> DataFrame:
        non_null = issues.filter(
            f"{self.group} IS NOT NULL AND {self.value} IS NOT NULL"
        )
        return non_null.selectExpr(
            *keep_cols, self.group, f"BIGINT({self.value}) AS value"
        )

    def labels(self) -> list[Column]:
        """Return the ``plot`` and ``group_name`` columns that identify a group across plots."""
        group_name = col(self.group).cast("string")
        return [lit(self.name).alias("plot"), group_name.alias("group_name")]


STARS_BY_LANGUAGE = BoxPlot("stars_by_language", "language", "stars")
DURATION_BY_CLASS = BoxPlot(
    "duration_by_class", "duration_class", "duration", few_values=True
)
BOX_PLOTS = (STARS_BY_LANGUAGE, DURATION_BY_CLASS)


def quantile(probability: float) -> Column:
    """Build an aggregate expression for a linearly interpolated quantile.

    Expects a ``value`` column and the running totals of its count, ``n_before`` and ``n_total``.
    """
    position = f"{probability}D * (n_total - 1)"
    lower = f"DOUBLE(max(IF(n_before <= floor({position}), value, NULL)))"
    upper = f"DOUBLE(max(IF(n_before <= ceil({position}), value, NULL)))"
    return expr(f"{lower} + ({upper} - {lower}) * max({position} % 1)")


def box_statistics(issues: DataFrame, plot: BoxPlot) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of each group.

    A whisker ends at the most extreme value within its fence, but never inside the box.
    """
    counts = _value_counts(issues, plot)
    return (
        skew.salted_join(
            counts, _quartiles_and_fences(counts, plot), [plot.group], spread_by="value"
        )
        .groupBy(plot.group)
        .agg(
            expr("sum(n) AS issue_count"),
            expr("min(q1) AS q1"),
            expr("min(median) AS median"),
            expr("min(q3) AS q3"),
            expr("min(least(IF(value >= low_fence, value, NULL), q1)) AS whisker_low"),
            expr(
                "max(greatest(IF(value <= high_fence, value, NULL), q3)) AS whisker_high"
            ),
            expr(
                "sum(IF(value < low_fence OR value > high_fence, n, 0)) AS outlier_count"
            ),
        )
    )


def find_outliers(
    issues: DataFrame, plots: tuple[BoxPlot, ...] = BOX_PLOTS
) -> DataFrame:
    """Return each plot's rows strictly outside their group's fences, labelled by ``side``."""
    fences = _union(
        _quartiles_and_fences(_value_counts(issues, plot), plot).select(
            *plot.labels(), "low_fence", "high_fence"
        )
        for plot in plots
    )
    points = _union(
        plot.points(issues, "row_id").select(*plot.labels(), "row_id", "value")
        for plot in plots
    )
    return (
        skew.join_summary(points, fences, ["plot", "group_name"], spread_by="row_id")
        .filter("value < low_fence OR value > high_fence")
        .selectExpr(
            "plot",
            "row_id",
            "group_name",
            "value AS observed",
            "IF(value < low_fence, 'low', 'high') AS side",
        )
    )


def approximate_quartiles(
    issues: DataFrame, plots: tuple[BoxPlot, ...] = BOX_PLOTS
) -> DataFrame:
    """Estimate each group's quartiles with a single-pass sketch. Count, min and max are exact."""
    quartiles_sql = (
        f"percentile_approx(value, array(0.25, 0.5, 0.75), {SKETCH_ACCURACY})"
    )
    return (
        _union(plot.points(issues).select(*plot.labels(), "value") for plot in plots)
        .groupBy("plot", "group_name")
        .agg(
            expr("count(*) AS issue_count"),
            expr("min(value) AS min_value"),
            expr(f"{quartiles_sql}[0] AS q1"),
            expr(f"{quartiles_sql}[1] AS median"),
            expr(f"{quartiles_sql}[2] AS q3"),
            expr("max(value) AS max_value"),
        )
    )


def _value_counts(issues: DataFrame, plot: BoxPlot) -> DataFrame:
    return plot.points(issues).groupBy(plot.group, "value").agg(expr("count(*) AS n"))


def _quartiles_and_fences(counts: DataFrame, plot: BoxPlot) -> DataFrame:
    """Compute the quartiles and Tukey fences of each group."""
    if not plot.few_values:
        counts = skew.with_integer_buckets(counts, "value")
    return (
        skew.running_totals(counts, [plot.group], "value", ["n"])
        .groupBy(plot.group)
        .agg(
            quantile(0.25).alias("q1"),
            quantile(0.5).alias("median"),
            quantile(0.75).alias("q3"),
        )
        .selectExpr(
            "*",
            f"q1 - {WHISKER_IQR_MULTIPLIER}D * (q3 - q1) AS low_fence",
            f"q3 + {WHISKER_IQR_MULTIPLIER}D * (q3 - q1) AS high_fence",
        )
    )


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
