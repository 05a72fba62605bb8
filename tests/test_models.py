import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, rows_of, create_duckdb_views
from tillgate.plans.models import categories, forecast, segments
from tillgate.plans.models.forecast import HOLDOUT_START
from tillgate.specs import spec_sql


def test_segments_are_converged_compact_and_ordered_by_centroid(
    spark, data_dir, output
):
    customers = rows_of(segments.customer_segments(spark, data_dir, output))
    expected_features = create_duckdb_views(data_dir).execute(
        "SELECT user_id, ln(count(*)), ln(avg(price)) FROM stored_fact"
        " WHERE user_id IS NOT NULL GROUP BY user_id"
    )
    assert_same_rows([row[:3] for row in customers], expected_features.fetchall())

    points = np.array([row[1:3] for row in customers])
    assignments = np.array([row[3] - 1 for row in customers])
    assert set(assignments) == {0, 1, 2, 3, 4}
    centroids = np.array(
        [points[assignments == segment].mean(axis=0) for segment in range(5)]
    )
    assert centroids.tolist() == sorted(centroids.tolist())
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), assignments]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_sq_distances.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    )

    stored_df = spark.read.parquet(f"{output}/models/segment_centres").drop("customers")
    assert_same_rows(
        stored_df,
        [(n, *centroid) for n, centroid in enumerate(centroids.tolist(), start=1)],
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir, output):
    revenue_sql = "SELECT gender, invoice_date, sum(price * quantity) FROM stored_fact GROUP BY ALL"
    revenue = {
        row[:2]: row[2] or 0.0
        for row in create_duckdb_views(sample_dir).execute(revenue_sql).fetchall()
    }
    days = [HOLDOUT_START + dt.timedelta(days=n) for n in range(-7, 28)]
    expected = [
        (
            gender,
            day,
            revenue.get((gender, day), 0.0),
            revenue.get((gender, days[n % 7]), 0.0),
        )
        for gender in {gender for gender, day in revenue if day and day < HOLDOUT_START}
        for n, day in enumerate(days[7:])
    ]
    result = rows_of(forecast.forecast_gender_revenue(spark, sample_dir, output))
    assert_same_rows([row[:4] for row in result], expected)

    actual, baseline, predicted = np.array([row[2:] for row in result]).T
    rmse = [
        math.sqrt(((estimate - actual) ** 2).mean())
        for estimate in (predicted, baseline)
    ]
    assert rmse[0] < rmse[1]
    assert_same_rows(spark.read.parquet(f"{output}/reports/forecast_errors"), [rmse])


def test_forecast_captures_trend_and_weekly_seasonality_without_leakage(spark):
    def expected_revenue(offset: int) -> float:
        return (1000.0 + offset) * (2 if offset % 7 == 0 else 1)

    def date_at(offset: int) -> dt.date:
        return HOLDOUT_START + dt.timedelta(days=offset)

    history = [
        ("F", date_at(n), 1e9 if n == -10 else expected_revenue(n))
        for n in range(-700, 0)
    ]
    history.append((None, date_at(-1), 5.0))
    holdout = [("F", date_at(0), 1e12), ("new", date_at(3), 1.0)]

    def fit_and_predict(rows: list[tuple]) -> list[tuple]:
        daily_df = make_df(spark, "gender string, day date, revenue double", rows)
        model = forecast.fit_weekday_trends(daily_df, HOLDOUT_START)
        return rows_of(forecast.forecast_days(model, HOLDOUT_START, weeks=4))

    predicted = fit_and_predict(history)
    assert_same_rows(fit_and_predict(history + holdout), predicted)
    assert len(predicted) == 2 * 28
    for gender, date, _, value in predicted:
        offset = (date - HOLDOUT_START).days
        assert value == pytest.approx(
            expected_revenue(offset) if gender else 5.0 * (offset % 7 == 6), rel=0.02
        )


def test_slope_reflects_three_year_old_revenue_and_short_trends(spark):
    def fit_slope(*periods: tuple[range, float]) -> float:
        rows = [
            ("F", HOLDOUT_START + dt.timedelta(weeks=week), amount)
            for weeks, amount in periods
            for week in weeks
        ]
        daily_df = make_df(spark, "gender string, day date, revenue double", rows)
        model = forecast.fit_weekday_trends(daily_df, HOLDOUT_START)
        return model.filter(model.weekday == HOLDOUT_START.weekday()).first().slope

    assert fit_slope((range(-170, -150), 1e6), (range(-150, 0), 1.0)) < -100
    assert 0 < fit_slope((range(-4, -2), 1.0), (range(-2, 0), 15.0)) < 0.1


def test_sparse_bin_is_smoothed_toward_its_log2_price_bucket(spark):
    def predict_category(majority_count: int) -> int:
        sales = [(4.1, 1, 7)] * majority_count + [(4.1, 1, 8)] * 50 + [(7.9, 1, 8)] * 5
        train_df = make_df(
            spark, "price double, quantity long, category_id long", sales
        )
        input_df = train_df.filter("price > 7").drop("category_id")
        model = categories.train_category_model(train_df)
        return (
            categories.predict_categories(input_df, model, "proposal").first().proposal
        )

    assert [predict_category(60), predict_category(500)] == [8, 7]


def test_category_model_beats_log2_price_bucket_baseline(spark, sample_dir, output):
    conn = create_duckdb_views(sample_dir)
    result = rows_of(categories.predict_missing_category(spark, sample_dir, output))
    sales = conn.execute(
        f"SELECT {spec_sql('price_value')} AS value, quantity, category_id, count(*)"
        " FROM customer_transaction WHERE value > 0 GROUP BY ALL"
    )
    assert_same_rows([row[:4] for row in result], sales.fetchall())
    assert len({(*row[:2], row[4]) for row in result}) == len(
        {row[:2] for row in result}
    )

    label_counts = defaultdict(Counter)
    train_sql = "SELECT price, category_id FROM stored_fact WHERE category_id IS NOT NULL ORDER BY 2"
    for price, label in conn.execute(train_sql).fetchall():
        label_counts[math.frexp(price)[1]][label] += 1
        label_counts["any"][label] += 1
    top_label = {
        bucket: counts.most_common(1)[0][0] for bucket, counts in label_counts.items()
    }
    assert {row[4] for row in result} <= set(label_counts["any"])

    labelled = [row for row in result if row[2] is not None]
    weights = [row[3] for row in labelled]
    model_accuracy = np.average([row[4] == row[2] for row in labelled], weights=weights)
    hits = [
        top_label.get(math.frexp(row[0])[1], top_label["any"]) == row[2]
        for row in labelled
    ]
    baseline_accuracy = np.average(hits, weights=weights)
    assert model_accuracy > baseline_accuracy
    report_df = spark.read.parquet(f"{output}/reports/category_accuracy")
    assert_same_rows(report_df, [(model_accuracy, baseline_accuracy)])


def test_unseen_feature_values_fall_back_to_coarser_buckets(spark):
    sales = (
        [(4.1, 1, 7)] * 50
        + [(4.1, 8, 8)] * 40
        + [(100.0, 1, 3), (100.0, 1, 2), (1.0, 1, None)]
    )
    model = categories.train_category_model(
        make_df(spark, "price double, quantity long, category_id long", sales)
    )
    expected = [
        (4.1, 8, 8),
        (4.1, None, 7),
        (101.0, -(2**63), 2),
        (1.0, 0, 7),
        (1e300, 1, 7),
    ]
    input_df = make_df(spark, "price double, quantity long", expected)
    assert_same_rows(
        categories.predict_categories(input_df, model, "category_id"), expected
    )
