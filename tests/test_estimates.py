"""Test sketches against exact counts, fits against brute force, and predictions against held-out timesheets."""

from __future__ import annotations

from datetime import date, timedelta
from fractions import Fraction
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from laborcost import EMPLOYEES, TIMESHEETS
from laborcost.estimates import (
    forecast,
    habits,
    peers,
    seasons,
    sketches,
    typical_shift,
)
from laborcost.operators import sql
from laborcost.sources.inputs import read_stored
from tests.support import (
    assert_rows,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
    shared_data_dir,
)

BRANCH_TIMESHEETS_SQL = f"(SELECT *, {sql.YEAR_MONTH} FROM {sql.eligible_timesheets()} WHERE branch_id IS NOT NULL)"


@pytest.fixture(params=["shared", "awkward", "empty"])
def data_dir(request):
    return (
        shared_data_dir("sf0.1")
        if request.param == "shared"
        else request.getfixturevalue(f"{request.param}_data")
    )


def make_timesheets(spark, shifts):
    """Build a timesheets DataFrame from (employee ID, work date, check-in minute, duration in minutes) tuples."""

    def format_time(minute):
        return None if minute is None else f"{minute // 60 % 24}:{minute % 60:02}:00"

    rows = [
        (
            timesheet_id,
            employee_id,
            work_date,
            format_time(start),
            format_time(duration and start + duration),
        )
        for timesheet_id, (employee_id, work_date, start, duration) in enumerate(shifts)
    ]
    return make_dataframe(spark, TIMESHEETS.schema, rows)


def make_employees(spark, branches):
    """Build an employees DataFrame from a mapping of employee ID to branch ID."""
    return make_dataframe(
        spark,
        EMPLOYEES.schema,
        [(*assignment, 6_000, "2020-01-01", None) for assignment in branches.items()],
    )


def test_approx_headcounts_are_within_five_percent(spark, data_dir):
    exact_sql = f"""
        SELECT if(branch_id IS NULL, 'company', 'branch') || if(month IS NULL, '_year', '_month'), *
        FROM (
            SELECT branch_id, year, month, count(DISTINCT employee_id) FROM {BRANCH_TIMESHEETS_SQL}
            GROUP BY year, CUBE (branch_id, month)
        )"""
    estimated = collect_sorted_rows(
        sketches.run_approx_active_employees(spark, data_dir)
    )
    for (*group, estimate), (*exact_group, count) in zip(
        estimated, collect_sorted_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        assert group == exact_group
        assert estimate >= 1 and abs(estimate - count) <= max(2, 0.05 * count)


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    exact_sql = f"SELECT branch_id, year, list(span) FROM {BRANCH_TIMESHEETS_SQL} WHERE span > 0 GROUP BY ALL"
    estimated = collect_sorted_rows(
        sketches.run_approx_shift_quantiles(spark, data_dir)
    )
    exact_rows = collect_sorted_rows(run_sql(exact_sql, data_dir))
    for (branch, year, count, *quantiles), (*group, spans) in zip(
        estimated, exact_rows, strict=True
    ):
        assert ([branch, year], count, quantiles) == (
            group,
            len(spans),
            sorted(quantiles),
        )
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in spans
            assert np.mean(np.less(spans, value)) <= probability + 0.01
            assert np.mean(np.less_equal(spans, value)) >= probability - 0.01


def assert_heavy_hitters(rows, exact_counts):
    total = sum(exact_counts.values())
    estimates = {employee_id: estimate for employee_id, estimate, _ in rows}
    assert len(estimates) == len(rows) and all(row[2] == total for row in rows)
    assert {
        employee_id
        for employee_id, count in exact_counts.items()
        if count >= 0.001 * total
    } <= set(estimates)
    for employee_id, estimate in estimates.items():
        assert (
            exact_counts[employee_id]
            >= 0.0005 * total
            >= abs(estimate - exact_counts[employee_id])
        )


def test_finds_heavy_hitters_in_staged_timesheets(spark, data_dir):
    exact_sql = "SELECT employee_id, count(*) FROM timesheets_staging WHERE employee_id IS NOT NULL GROUP BY ALL"
    exact_counts = dict(collect_sorted_rows(run_sql(exact_sql, data_dir)))
    assert_heavy_hitters(
        collect_sorted_rows(sketches.run_approx_busiest_badges(spark, data_dir)),
        exact_counts,
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    remainders = {3: 0, 660: 1, 990: 2, 2010: 5}
    hot_key_sql = "CASE " + " ".join(
        f"WHEN id % {modulus} = {remainder} THEN -{modulus}"
        for modulus, remainder in remainders.items()
    )
    timesheets = spark.range(600_000, numPartitions=6).selectExpr(
        f"{hot_key_sql} ELSE id div 4 END AS employee_id"
    )
    exact_counts = dict(collect_sorted_rows(timesheets.groupBy("employee_id").count()))
    assert_heavy_hitters(
        collect_sorted_rows(sketches.approx_frequent_employee_ids(timesheets)),
        exact_counts,
    )


def assert_least_squares(fitted):
    if not fitted.empty:
        design = (
            np.hstack(
                [
                    pd.get_dummies(fitted.branch_id),
                    pd.get_dummies(fitted.year * 12 + fitted.month),
                ]
            )
            * 1.0
        )
        expected = np.exp(
            design @ np.linalg.lstsq(design, np.log(fitted.cost_per_hour))[0]
        )
        np.testing.assert_allclose(fitted.expected_cost, expected, rtol=1e-8)


def test_seasonal_effects_match_dense_least_squares_fit(spark, data_dir):
    fitted = seasons.run_branch_season_effects(spark, data_dir).toArrow()
    costs_sql = f"""
        SELECT branch_id, {sql.YEAR_MONTH}, {sql.per_hour()} FROM {sql.branch_months()} WHERE pay > 0 AND minutes > 0"""
    assert_rows(
        fitted.drop_columns("expected_cost"),
        collect_sorted_rows(run_sql(costs_sql, data_dir)),
    )
    assert_least_squares(fitted.to_pandas())


def test_seasonal_effects_with_little_or_no_month_overlap_between_branches(spark):
    rng, branches = Random(0), [*range(1, 9), 11]
    shifts = [
        (branch, date(2024, branch + offset, 1), 0, rng.randint(5, 900))
        for branch in branches
        for offset in (0, 1)
    ]
    employees = make_employees(spark, dict(zip(branches, branches)))
    assert_least_squares(
        seasons.branch_season_effects(
            employees, make_timesheets(spark, shifts)
        ).toPandas()
    )


def test_sigma_clipping_matches_brute_force_over_many_iterations_and_at_threshold(
    spark,
):
    durations = {
        1: [10] * 60 + [10 + 2**power for power in range(11)],
        2: [480] * 9
        + [
            487
        ],  # 487 is exactly three standard deviations from the mean, so it is retained
        3: [480] * 10 + [487],
        4: [300],
    }
    expected = []
    for branch, samples in durations.items():
        inliers, previous = samples, None
        while inliers != previous:
            previous, mean = inliers, Fraction(sum(inliers), len(inliers))
            variance = sum((duration - mean) ** 2 for duration in inliers) / len(
                inliers
            )
            inliers = [
                duration
                for duration in inliers
                if (duration - mean) ** 2 <= 9 * variance
            ]
        expected.append(
            (
                branch,
                len(samples),
                len(inliers),
                sum(inliers) / len(inliers),
                min(inliers),
                max(inliers),
            )
        )
    timesheets = make_timesheets(
        spark,
        [
            (employee_id, "2024-01-02", 0, duration)
            for employee_id in durations
            for duration in durations[employee_id]
        ],
    )
    assert_rows(
        typical_shift.typical_shift_length(
            make_employees(spark, dict(zip(durations, durations))), timesheets
        ),
        expected,
    )


def test_peer_clusters_are_compact_and_independent_of_row_order(spark, data_dir):
    employees, timesheets = read_stored(spark, data_dir)
    clustered = peers.branch_peer_groups(employees, timesheets).toArrow()
    profiles_sql = f"""
        SELECT branch_id, avg(minutes), avg((isodow(work_date) > 5)::INT), count(DISTINCT employee_id)
        FROM {BRANCH_TIMESHEETS_SQL} GROUP BY ALL"""
    assert_rows(
        clustered.drop_columns("peer_group"),
        collect_sorted_rows(run_sql(profiles_sql, data_dir)),
    )
    assert_rows(
        peers.branch_peer_groups(employees.repartition(3), timesheets.repartition(7)),
        collect_sorted_rows(clustered),
    )

    branches = clustered.to_pandas()
    assert set(branches.peer_group) <= set(range(5))
    if len(branches) >= 100:
        features = np.column_stack(
            [
                branches.mean_minutes,
                branches.weekend_share,
                np.log(branches.employee_count),
            ]
        )
        points = (features - features.mean(axis=0)) / features.std(axis=0)
        labels = branches.peer_group.to_numpy()
        assert set(labels) == set(range(5))
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        assert (
            np.mean(
                ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
                == labels
            )
            >= 0.98
        )
        assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (points**2).sum()


def test_peer_clustering_logs_non_convergence(spark, awkward_data, caplog):
    peers.branch_peer_groups(*read_stored(spark, awkward_data), groups=2, max_passes=0)
    assert "have not settled" in caplog.text


def test_fewer_distinct_branch_profiles_than_clusters(spark):
    timesheets = make_timesheets(
        spark,
        [
            (1, "2024-01-02", 0, 300),
            (2, "2024-01-02", 0, 300),
            (3, "2024-01-02", 0, 500),
        ],
    )
    clustered = peers.branch_peer_groups(
        make_employees(spark, {1: 1, 2: 2, 3: 3}), timesheets
    )
    assert_rows(clustered.select("branch_id", "peer_group"), [(1, 0), (2, 0), (3, 1)])


def test_predictions_cover_missing_and_holdout_minutes_and_beat_constant_baseline(
    spark, data_dir
):
    predictions = habits.run_predict_missing_minutes(spark, data_dir)
    expected_sql = f"""
        SELECT timesheet_id, if(span IS NULL, 'fill', 'check'), span FROM (SELECT *, {sql.SPAN} AS span FROM timesheets)
        WHERE span IS NULL OR (span > 0 AND work_date >= '2024-12-01')"""
    assert_rows(
        predictions.drop("predicted_minutes"),
        collect_sorted_rows(run_sql(expected_sql, data_dir)),
    )
    assert predictions.where(
        "predicted_minutes IS NULL OR predicted_minutes NOT BETWEEN 0 AND 1440"
    ).isEmpty()
    error = habits.compute_holdout_error(predictions)
    assert error.sheets < 1000 or error.model <= 0.6 * error.default


def test_predictions_fall_back_from_day_type_to_employee_then_branch_then_default(
    spark,
):
    monday = "2024-01-01"
    friday = "2024-01-05"
    saturday = "2024-01-06"
    to_impute = [
        (1, saturday),
        (1, friday),
        (1, None),
        (2, saturday),
        (3, monday),
        (None, monday),
    ]
    training = [(1, monday, 0, 400)] * 4 + [(1, saturday, 0, 200)] * 3
    holdout = [(1, "2024-02-03", 0, 900)] * 9
    timesheets = make_timesheets(
        spark, [(*shift, None, None) for shift in to_impute] + training + holdout
    )
    predictions = habits.predict_missing_minutes(
        make_employees(spark, {1: 10, 2: 10, 3: 11}), timesheets, date(2024, 2, 1)
    )
    minutes = [
        value
        for _, value in collect_sorted_rows(
            predictions.select("timesheet_id", "predicted_minutes")
        )
    ]
    assert minutes == [200, 400, 400, 200, 480, 480] + [200] * 9


def test_injected_anomalies_rank_above_regular_night_shifts(spark):
    rng = Random(0)
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(60)]
    start_minutes = {1: 480, 2: 1320, 3: 1440}
    # Synthetic anomalies: swapped times, a night worker's day shift, a double badge scan, a new hire at an odd hour.
    anomalies = [
        (1, days[0], 1020, 900),
        (2, days[0], 540, 540),
        (3, days[0], 1440, 1),
        (4, days[0], 120, 540),
    ]
    baseline = [
        (
            employee_id,
            day,
            start_minutes[employee_id] + rng.randint(-20, 20),
            rng.randint(520, 560),
        )
        for employee_id in start_minutes
        for day in days
    ]
    employees = make_employees(spark, {1: 10, 2: 11, 3: 12, 4: 10})
    scored = habits.score_unusual_sheets(
        employees, make_timesheets(spark, anomalies + baseline)
    )
    assert_rows(
        scored.where("review_rank <= 4 OR score > 4").select("timesheet_id"),
        [(0,), (1,), (2,), (3,)],
    )


def test_scores_durations_missing_times_midnights_and_day_types_against_their_baselines(
    spark,
):
    monday, saturday = "2024-01-01", "2024-01-06"
    # These cases, including the malformed time, are synthetic.
    cases = {
        "usual": (1, monday, "08:00:00", "12:00:00"),
        "twelve hours": (1, monday, "08:00:00", "20:00:00"),
        "nearly all day": (1, monday, "00:10:00", "23:50:00"),
        "all day": (1, monday, "0:00:00", "24:00:00"),
        "usual saturday": (1, saturday, "10:00:00", "11:00:00"),
        "saturday's hours on a monday": (1, monday, "10:00:00", "11:00:00"),
        "rare omission": (1, monday, "08:00:00", None),
        "junk": (1, monday, "08:00:00", "noon"),
        "habitual omission": (2, monday, "08:00:00", None),
        "newcomer at midnight": (5, monday, "00:00:00", "08:00:00"),
    }
    baseline = [cases["usual"]] * 80 + [
        cases["usual saturday"],
        cases["habitual omission"],
    ] * 20
    baseline += [
        (3, monday, "23:50:00", "07:50:00"),
        (4, monday, "00:10:00", "08:10:00"),
    ] * 12
    timesheets = make_dataframe(
        spark,
        TIMESHEETS.schema,
        [(key, *row) for key, row in enumerate([*cases.values(), *baseline])],
    )
    scored = habits.score_unusual_sheets(
        make_employees(spark, {1: 10, 2: 10, 3: 11, 4: 11, 5: 11}), timesheets
    )
    rows = dict(zip(cases, scored.orderBy("timesheet_id").collect()))
    scores = {name: row.score for name, row in rows.items()}

    assert [
        rows[name].length_off for name in ("twelve hours", "nearly all day", "all day")
    ] == [480, 1180, 1200]
    assert (
        0
        == scores["usual"]
        < scores["twelve hours"]
        < scores["nearly all day"]
        < scores["all day"]
    )
    assert 0 < scores["habitual omission"] < scores["rare omission"] < scores["junk"]
    assert (
        rows["newcomer at midnight"].checkin_off,
        scores["newcomer at midnight"],
    ) == (0, 0)
    assert 0 == scores["usual saturday"] < scores["saturday's hours on a monday"]


def test_every_timesheet_is_scored_once_and_ranked_by_score(spark, data_dir):
    scored = habits.run_score_unusual_sheets(spark, data_dir).toArrow().to_pandas()
    assert_rows(
        run_sql("SELECT timesheet_id FROM timesheets", data_dir),
        zip(scored.timesheet_id),
    )
    assert (scored.score >= 0).all()
    assert (
        scored.review_rank == scored.score.rank(method="min", ascending=False)
    ).all()


def test_forecast_reports_actuals_and_beats_naive_baseline(spark, data_dir):
    september_sql = (
        f"FROM {sql.branch_months()} WHERE month_start = '2024-09-01' AND minutes > 0"
    )
    quarter_sql = f"""
        SELECT branch_id, minutes AS repeated, make_date(2024, unnest([10, 11, 12]), 1) AS month_start {september_sql}"""
    expected = run_sql(
        f"""SELECT branch_id, {sql.YEAR_MONTH}, q.pay, coalesce(minutes, 0) / 60 AS hours, repeated / 60 AS repeated
        FROM {sql.with_pay(quarter_sql)} q LEFT JOIN {sql.branch_months()} USING (branch_id, month_start)""",
        data_dir,
    )
    result = forecast.run_forecast_branch_hours(spark, data_dir).toArrow()
    assert_rows(
        result.drop_columns(["forecast_hours", "forecast_cost"]),
        collect_sorted_rows(expected.drop_columns("repeated")),
    )

    predictions = result.to_pandas()
    actuals = expected.to_pandas()
    assert (
        np.isfinite(predictions.forecast_hours) & (predictions.forecast_hours >= 0)
    ).all()
    np.testing.assert_allclose(
        predictions.forecast_cost,
        predictions.pay / predictions.forecast_hours.replace(0, 1),
    )
    if predictions.branch_id.nunique() >= 100:
        baseline_error = (actuals.repeated - actuals.hours).abs().sum()
        assert (
            predictions.forecast_hours - predictions.actual_hours
        ).abs().sum() <= 0.9 * baseline_error


def test_forecast_uses_history_older_than_one_year(spark):
    def forecast_with_history(historical_minutes):
        timesheets = make_timesheets(
            spark, [(1, "2022-10-03", 0, historical_minutes), (1, "2024-09-02", 0, 480)]
        )
        result = forecast.forecast_branch_hours(
            make_employees(spark, {1: 10}), timesheets, date(2024, 10, 1), months=1
        )
        return result.first().forecast_hours

    assert forecast_with_history(100) < forecast_with_history(900)


def test_forecast_has_no_future_data_leakage(spark, awkward_data):
    employees, timesheets = read_stored(spark, awkward_data)
    start = date(2024, 10, 1)
    with_future, without_future = (
        forecast.forecast_branch_hours(employees, input_timesheets, start).drop(
            "actual_hours"
        )
        for input_timesheets in (
            timesheets,
            timesheets.where(F.col("work_date") < start),
        )
    )
    assert not without_future.isEmpty()
    assert_rows(with_future, collect_sorted_rows(without_future))
