import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from issueclock.operators import correlation, quantiles, sketches, statistics
from issueclock.plans import exploration, featurization
from tests import brute_force
from tests.odd_tables import make_edge_case_tables
from tests.support import collect_dicts, create_df, read_rows, values, write_tables


@pytest.fixture(scope="module", params=["generated", "odd", "empty"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "generated":
        return f"{data_root}/sf0.1"
    tables = make_edge_case_tables() if request.param == "odd" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture(scope="module")
def stored(data_dir):
    rows = read_rows(data_dir, "stored_issues")
    for row in rows:
        has_dates = row["created_at"] and row["closed_at"]
        row["duration"] = (
            (row["closed_at"] - row["created_at"]).days if has_dates else None
        )
    return rows


def column(spark, schema, column_values):
    return create_df(spark, schema, [(value,) for value in column_values])


def test_histogram_includes_maximum_in_last_bin_and_keeps_empty_bins(spark):
    durations_df = column(spark, "duration int", [0, 4, 5, 99, 100, None])
    counts = values(statistics.duration_histogram(durations_df), "bin", "issue_count")
    assert counts == list(enumerate([2, 1, *[0] * 17, 2]))


def test_histogram_centres_constant_durations_in_one_day_range(spark):
    durations_df = column(spark, "duration int", [3, 3, 3])
    bins = collect_dicts(statistics.duration_histogram(durations_df).orderBy("bin"))
    assert (bins[0]["lower_edge"], bins[19]["upper_edge"], bins[10]["issue_count"]) == (
        2.5,
        3.5,
        3,
    )


def test_percentages_round_half_up(spark):
    classes_df = column(spark, "duration_class int", [1] + [None] * 31)
    assert values(statistics.class_percentages(classes_df), "percentage") == [
        3.13,
        96.88,
    ]


@pytest.mark.parametrize(
    ("stars", "box"),
    [
        ([1, 2, 3, 4, 5, 100], (2.25, 3.5, 4.75, 1, 5, 1)),
        ([0, 0, 0, 100], (0, 0, 25, 0, 25, 1)),
        ([7], (7, 7, 7, 7, 7, 0)),
    ],
)
def test_box_statistics(spark, stars, box):
    issues_df = column(spark, "stars bigint", stars).withColumn("language", lit("Go"))
    result_df = quantiles.box_statistics(issues_df, quantiles.STARS_BY_LANGUAGE)
    assert tuple(result_df.first()) == ("Go", len(stars), *box)


def test_quartiles_across_many_buckets_match_numpy(spark):
    rng = random.Random(3)
    stars = [int(rng.gauss(0, 10 ** rng.randint(1, 7))) for _ in range(5002)]
    issues_df = column(spark, "stars bigint", stars).withColumn("language", lit("Go"))
    box = quantiles.box_statistics(issues_df, quantiles.STARS_BY_LANGUAGE).first()
    assert [box.q1, box.median, box.q3] == np.quantile(
        stars, [0.25, 0.5, 0.75]
    ).tolist()


def test_correlation_is_numerically_stable_for_large_values(spark):
    rows = [("Go", 10**12 + n, n * n) for n in range(20)]
    issues_df = create_df(spark, "language string, stars bigint, duration int", rows)
    expected = np.corrcoef(range(20), [n * n for n in range(20)])[0, 1]
    for row in correlation.stars_duration_correlation(issues_df).collect():
        assert (row.pearson, row.spearman) == pytest.approx((expected, 1))


def test_approximate_quartiles_are_within_rank_error_bound(spark, data_dir, stored):
    groups = defaultdict(list)
    for row in stored:
        for plot in quantiles.BOX_PLOTS:
            if row[plot.group] is not None and row[plot.value] is not None:
                groups[plot.name, str(row[plot.group])].append(row[plot.value])
    boxes = collect_dicts(exploration.approx_box_quartiles(spark, data_dir))
    assert len(boxes) == len(groups)
    for box in boxes:
        sorted_values = sorted(groups[box["plot"], box["group_name"]])
        n = len(sorted_values)
        assert box["issue_count"] == n
        assert (box["min_value"], box["max_value"]) == (
            sorted_values[0],
            sorted_values[-1],
        )
        for quantile, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            min_rank = bisect_left(sorted_values, box[name]) + 1
            max_rank = bisect_right(sorted_values, box[name])
            assert min_rank <= max_rank
            assert (
                min_rank - (0.001 * n + 1) <= quantile * n <= max_rank + (0.001 * n + 1)
            )


def test_distinct_issues_are_estimated_within_five_percent(spark, data_dir, stored):
    groups = defaultdict(list, {("all", None): []})
    for row in stored:
        if row["issue_id"] is not None:
            groups["all", None].append(row["issue_id"])
            if row["language"] is not None:
                groups["language", row["language"]].append(row["issue_id"])
    estimates = collect_dicts(exploration.approx_distinct_issues(spark, data_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        issue_ids = groups[row["scope"], row["language"]]
        assert row["distinct_issues"] <= row["row_count"] == len(issue_ids)
        assert row["distinct_issues"] == pytest.approx(
            len(set(issue_ids)), rel=0.05, abs=2
        )


def assert_frequent_terms(result_df, counts, limit, max_error):
    rows = collect_dicts(result_df)
    sorted_counts = sorted(counts.values(), reverse=True)
    threshold = sorted_counts[limit - 1] if len(sorted_counts) >= limit else 0
    assert len(rows) <= limit
    assert {term for term, n in counts.items() if n > threshold + 2 * max_error} <= {
        r["term"] for r in rows
    }
    for row in rows:
        assert counts[row["term"]] >= max(threshold - 2 * max_error, 1)
        assert abs(row["estimated_count"] - counts[row["term"]]) <= max_error
    assert {row["total_tokens"] for row in rows} <= {counts.total()}


def test_approximate_vocabulary_is_within_error_bound(spark, data_dir):
    counts = Counter(
        token
        for row in read_rows(data_dir, "api_issues")
        if row["state"] == "closed" and row["pull_request"] is None
        for token in brute_force.tokens(row)
    )
    result_df = featurization.approx_top_vocabulary(spark, data_dir)
    assert_frequent_terms(result_df, counts, 5000, counts.total() / 100_000)


def test_frequent_terms_are_retained_when_sketch_exceeds_capacity(spark):
    rng = random.Random(5)
    token_lists = [
        [f"t{int(rng.paretovariate(0.3))}" for _ in range(50)] for _ in range(1000)
    ]
    counts = Counter(token for tokens in token_lists for token in tokens)
    assert len(counts) > 4 * 700
    documents_df = column(spark, "tokens array<string>", token_lists).repartition(4)
    result_df = sketches.frequent_terms(documents_df, limit=20, tracked=700)
    assert_frequent_terms(result_df, counts, 20, 3.8 * counts.total() / 700)


def test_scatter_sample_is_representative_per_language(spark, data_dir, stored):
    populations = defaultdict(list)
    samples = defaultdict(list)
    for row in stored:
        if row["stars"] is not None and row["duration"] is not None:
            populations[row["language"]].append(
                (row["row_id"], row["stars"], row["duration"])
            )
    for row in collect_dicts(exploration.sample_scatter_points(spark, data_dir)):
        samples[row["language"]].append(row)
    assert samples.keys() == populations.keys()
    for language, rows in samples.items():
        points = {(row["row_id"], row["stars"], row["duration"]) for row in rows}
        assert points <= set(populations[language])
        assert len(points) == len(rows) == min(len(populations[language]), 200)
        assert math.fsum(row["weight"] for row in rows) == pytest.approx(
            len(populations[language])
        )
        for sample, population in zip(
            np.sort([*points], 0).T, np.sort(populations[language], 0).T
        ):
            cdfs = [
                np.searchsorted(x, population, "right") / len(x)
                for x in (sample, population)
            ]
            assert np.abs(cdfs[0] - cdfs[1]).max() <= 0.2


def test_scatter_sample_is_independent_of_partitioning(spark):
    rows = [(row_id, "Go", 1, 1) for row_id in range(500)]
    issues_df = create_df(
        spark, "row_id bigint, language string, stars bigint, duration int", rows
    )
    sample_dfs = [
        statistics.sample_scatter_points(issues_df.repartition(n), 10) for n in (1, 7)
    ]
    assert values(sample_dfs[0], "row_id") == values(sample_dfs[1], "row_id")
