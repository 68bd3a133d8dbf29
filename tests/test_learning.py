"""Tests that fitted models outperform their baselines on holdout days without data leakage."""

import json
import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from adshelf.learning import clicks, forecast, segments, smoothing, suggestions
from adshelf.learning.day_effects import day_adjusted_ctr
from adshelf.learning.exploration import add_exploration_slots
from adshelf.operators.logs import filter_valid_rows
from adshelf.queries import learned
from adshelf.queries.shared_sql import LOG_CTES
from adshelf.sources.inputs import InputTables
from tests.builders import (
    APRIL_27,
    APRIL_28,
    APRIL_29,
    make_df,
    make_lists_df,
    make_logs,
)
from tests.compare import assert_matches_sql, connect, rows

APRIL_10 = date(2023, 4, 10)
APRIL_30 = date(2023, 4, 30)
MAY_1 = date(2023, 5, 1)
MAY_7 = date(2023, 5, 7)


def run_reference_sql(data_dir, sql):
    with connect(data_dir) as connection:
        return connection.sql(f"WITH {LOG_CTES} {sql}").fetchall()


def read_scorecard(output_dir):
    [file] = (output_dir / "scorecards").glob("*.json")
    scorecard = json.loads(file.read_text())
    return scorecard["model"], scorecard["baseline"]


def replace_holdout_values(log_df, **values):
    """Return the valid log rows with the given columns overwritten from the first holdout day onward."""
    overrides = {
        name: when(col("date") >= MAY_1, value).otherwise(col(name))
        for name, value in values.items()
    }
    return filter_valid_rows(log_df).withColumns(overrides)


def mean_log_likelihood(counts, shape, rate):
    def log_likelihood(c, n):
        odds = n / rate
        return (
            math.lgamma(c + shape)
            - math.lgamma(shape)
            + c * math.log(odds)
            - (c + shape) * math.log(1 + odds)
        )

    return sum(log_likelihood(*row) for row in counts) / len(counts)


@pytest.mark.parametrize("most_impressions", [10, 1_000_000])
def test_prior_maximises_likelihood(spark, most_impressions):
    rng = np.random.default_rng(1)
    impressions = rng.integers(1, most_impressions, 3000)
    counts = list(
        zip(
            rng.poisson(impressions * rng.gamma(2, 1 / 8, 3000)).tolist(),
            impressions.tolist(),
            strict=True,
        )
    )
    prior = smoothing.fit_prior(
        make_df(spark, "clicks long, impressions long", [*counts, (50, 0)])
    )

    assert (prior.clicks, prior.impressions) == pytest.approx((2, 8), rel=0.2)
    factors = [0.5, 0.9, 0.98, 1, 1.02, 1.1, 2]
    max_log_likelihood = max(
        mean_log_likelihood(counts, prior.clicks * a, prior.impressions * b)
        for a in factors
        for b in factors
    )
    assert (
        mean_log_likelihood(counts, prior.clicks, prior.impressions)
        > max_log_likelihood - 1e-4
    )


@pytest.mark.parametrize("shape", [2, 2500, 10_000])
def test_prior_fits_low_variance_rates_at_high_volume(spark, shape):
    rng = np.random.default_rng(2)
    impressions = rng.integers(500_000, 2_000_000, 5000)
    n_clicks = rng.poisson(impressions * rng.gamma(shape, 0.02 / shape, 5000))
    counts = list(zip(n_clicks.tolist(), impressions.tolist(), strict=True))
    prior = smoothing.fit_prior(make_df(spark, "clicks long, impressions long", counts))
    max_log_likelihood = max(
        mean_log_likelihood(counts, shape * factor, shape * factor / 0.02)
        for factor in np.linspace(0.8, 1.2, 21)
    )
    assert (
        mean_log_likelihood(counts, prior.clicks, prior.impressions)
        > max_log_likelihood - 1e-4
    )


@pytest.mark.parametrize("cells", [[], [(3, 0)], [(0, 5), (0, 9)], [(2, 4)] * 3])
def test_prior_is_positive_and_finite_on_degenerate_counts(spark, cells):
    prior = smoothing.fit_prior(make_df(spark, "clicks long, impressions long", cells))
    assert 0 < prior.clicks < math.inf
    assert 0 < prior.impressions < math.inf


def test_smoothed_top_ctr_matches_reference_sql_for_fitted_prior(spark, awkward_dir):
    result_df = learned.smoothed_top_ctr(spark, awkward_dir)
    prior = result_df.first()
    sql = f"""
        WITH {LOG_CTES}, scored AS (
            SELECT * EXCLUDE (ctr), (clicks + prior_clicks) / (impressions + prior_impressions) AS score
            FROM ad_counts, (SELECT DOUBLE '{prior.prior_clicks}' AS prior_clicks,
                                    DOUBLE '{prior.prior_impressions}' AS prior_impressions))
        SELECT date, advertiser_id, row_number() OVER (PARTITION BY date, advertiser_id ORDER BY score DESC, product_id)
               AS rank, product_id, clicks, impressions, score, prior_clicks, prior_impressions
        FROM scored QUALIFY rank <= 20"""
    assert_matches_sql(result_df, sql, awkward_dir)


def test_adjusted_ctr_controls_for_day_effects(spark):
    # Every CTR doubles on the second day, so a product shown only that day should get the same adjusted CTR.
    traffic = [(APRIL_27, "A", "both", 10, 100, 0), (APRIL_28, "A", "both", 20, 100, 0)]
    traffic += [
        (APRIL_27, "A", "early", 1, 10, 0),
        (APRIL_28, "A", "late", 2, 10, 0),
        (APRIL_29, "A", "dull", 0, 5, 0),
    ]
    rates = dict(
        rows(
            day_adjusted_ctr(make_logs(spark, traffic)[0], iterations=5),
            "product_id",
            "adjusted_ctr",
        )
    )
    assert rates == pytest.approx(
        {"both": 0.15, "early": 0.15, "late": 0.15, "dull": 0}, rel=0.02
    )


def test_click_model_outperforms_base_rate(spark, tmp_path, sample_dir):
    scored_df = learned.click_probability_model(spark, sample_dir, output=str(tmp_path))
    holdout_sql = f"WITH {LOG_CTES} SELECT * EXCLUDE (ctr) FROM ad_counts WHERE date BETWEEN '{MAY_1}' AND '{MAY_7}'"
    assert_matches_sql(scored_df.drop("probability"), holdout_sql, sample_dir)

    [(base_rate,)] = run_reference_sql(
        sample_dir,
        f"SELECT avg(is_click::INT) FROM served WHERE NOT is_view AND date < '{MAY_1}'",
    )
    positives, negatives, probability = np.array(
        rows(scored_df, "clicks", "impressions", "probability")
    ).T
    log_losses = [
        -(positives * np.log(p) + negatives * np.log(1 - p)).sum()
        / (positives + negatives).sum()
        for p in (probability, base_rate)
    ]
    assert log_losses[0] < 0.98 * log_losses[1]
    assert read_scorecard(tmp_path) == pytest.approx(log_losses)


def test_click_model_has_no_holdout_leakage(spark, tmp_path, awkward_dir):
    ads = InputTables(spark, awkward_dir).ads.filter(
        col("type").isin("click", "impression")
    )
    results = [
        clicks.train_and_score(log_df, None, MAY_1, MAY_7, str(tmp_path / name))[
            0
        ].drop("clicks", "impressions")
        for name, log_df in (
            ("real", ads),
            ("altered", replace_holdout_values(ads, type="click")),
        )
    ]
    assert rows(results[0]) == rows(results[1]) != []


@pytest.mark.parametrize(
    "past", [[], [(APRIL_28, "A", "p", 9, 0, 0)], [(APRIL_28, "A", "p", 0, 9, 0)]]
)
def test_unseen_and_single_class_products_score_strictly_between_zero_and_one(
    spark, tmp_path, past
):
    ads, _ = make_logs(
        spark, [*past, (MAY_1, "A", "p", 1, 1, 0), (MAY_1, "NEW", "new", 1, 0, 0)]
    )
    scored_df, _ = clicks.train_and_score(
        ads, None, MAY_1, MAY_7, str(tmp_path / "model")
    )
    assert [
        0 < probability < 1 for (probability,) in rows(scored_df, "probability")
    ] == [True, True]


def test_forecast_outperforms_last_week_baseline(spark, tmp_path, sample_dir):
    result_df = learned.view_forecast(spark, sample_dir, output=str(tmp_path))
    weekly_views_sql = f"""
        WITH {LOG_CTES}
        SELECT advertiser_id, product_id,
               count(*) FILTER (date BETWEEN '2023-04-24' AND '{APRIL_30}') AS last_week_views,
               count(*) FILTER (date BETWEEN '{MAY_1}' AND '{MAY_7}') AS actual_views
        FROM served WHERE is_view GROUP BY 1, 2 HAVING bool_or(date BETWEEN '{APRIL_10}' AND '{APRIL_30}')"""
    assert_matches_sql(result_df.drop("forecast"), weekly_views_sql, sample_dir)

    predicted, last_week, actual = np.array(
        rows(result_df, "forecast", "last_week_views", "actual_views")
    ).T
    errors = abs(predicted - actual).sum(), abs(last_week - actual).sum()
    assert predicted.min() >= 0
    assert errors[0] < 0.9 * errors[1]
    assert read_scorecard(tmp_path) == errors


def test_forecast_has_no_holdout_leakage(spark, awkward_dir):
    views = InputTables(spark, awkward_dir).views
    results = [
        forecast.forecast_views(log_df, None, APRIL_10, APRIL_30)[0].drop(
            "actual_views"
        )
        for log_df in (views, replace_holdout_values(views, product_id="p1"))
    ]
    assert rows(results[0]) == rows(results[1])
    assert any(predicted for (predicted,) in rows(results[0], "forecast"))


def test_advertiser_clustering_converges(spark, sample_dir):
    counts = {}
    sql = "SELECT advertiser_id, isodow(date) - 1, count(*) FROM served WHERE is_view GROUP BY ALL"
    for advertiser, weekday, views in run_reference_sql(sample_dir, sql):
        counts.setdefault(advertiser, np.zeros(7))[weekday] = views
    assignments = rows(learned.advertiser_segments(spark, sample_dir))
    assert [row[:2] for row in assignments] == [
        (advertiser, counts[advertiser].sum()) for advertiser in sorted(counts)
    ]

    profiles = np.array(
        [counts[advertiser] / views for advertiser, views, _, _ in assignments]
    )
    labels = np.array([row[2] for row in assignments])
    centroids = np.array(
        [profiles[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(assignments)), labels]
    assert [row[3] for row in assignments] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        assigned_distances.sum()
        <= 0.8 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_fewer_profiles_than_segments(spark):
    _, views = make_logs(
        spark, [(APRIL_28, "A", "p", 0, 0, 1), (APRIL_28, "B", "p", 0, 0, 5)]
    )
    assert rows(segments.segment_advertisers(views)) == [
        ("A", 1, 0, 0.0),
        ("B", 5, 0, 0.0),
    ]


def test_suggestions_outperform_popularity_baseline(spark, tmp_path, sample_dir):
    sql_prefix = "SELECT advertiser_id, product_id FROM served WHERE is_view AND date"
    training_rows = run_reference_sql(sample_dir, f"{sql_prefix} < '{MAY_1}'")
    training_pairs = set(training_rows)
    holdout_pairs = set(
        run_reference_sql(sample_dir, f"{sql_prefix} BETWEEN '{MAY_1}' AND '{MAY_7}'")
    )
    view_counts = Counter(product for _, product in training_rows)
    popular_products = sorted(
        view_counts, key=lambda product: (-view_counts[product], product)
    )

    suggested = {}
    for advertiser, rank, product, score in rows(
        learned.catalog_suggestions(spark, sample_dir, output=str(tmp_path))
    ):
        suggested.setdefault(advertiser, []).append((-score, product))
        assert rank == len(suggested[advertiser])
        assert product in view_counts
        assert (advertiser, product) not in training_pairs
    assert set(suggested) == {advertiser for advertiser, _ in training_pairs}

    model_hits = baseline_hits = 0
    for advertiser, ranked_products in suggested.items():
        assert ranked_products == sorted(ranked_products)
        assert (
            len({product for _, product in ranked_products})
            == len(ranked_products)
            == 20
        )
        model_hits += sum(
            (advertiser, product) in holdout_pairs for _, product in ranked_products
        )
        unseen_products = [
            product
            for product in popular_products
            if (advertiser, product) not in training_pairs
        ]
        baseline_hits += sum(
            (advertiser, product) in holdout_pairs for product in unseen_products[:20]
        )
    assert model_hits > 2 * baseline_hits
    assert read_scorecard(tmp_path) == (model_hits, baseline_hits)


def test_suggestions_have_no_holdout_leakage(spark, awkward_dir):
    views = InputTables(spark, awkward_dir).views
    results = [
        suggestions.suggest_products(log_df, None, MAY_1, MAY_7, iterations=1)[0]
        for log_df in (views, replace_holdout_values(views, product_id="t1"))
    ]
    assert rows(results[0]) == rows(results[1]) != []


def test_exploration_replaces_unclicked_product_and_retries_after_lookback_window(
    spark,
):
    day_after_window = APRIL_28 + timedelta(days=8)
    impressions_by_day = {
        APRIL_27: {"x": 1, "y": 3},
        APRIL_28: {"x": 9},
        day_after_window: {"x": 1, "y": 2},
    }
    traffic = [
        (day, "A", product, 0, n, 0)
        for day, impressions in impressions_by_day.items()
        for product, n in impressions.items()
    ]
    ads, _ = make_logs(spark, [*traffic, (APRIL_27, "A", "proven", 30, 30, 0)])
    published = make_lists_df(
        spark,
        {(day, "A", "modelo_1"): ["best", "second"] for day in impressions_by_day},
    )
    result_df = add_exploration_slots(ads, None, published, k=2, trial_places=1)
    assert [row[2] for row in rows(result_df, "date", "rank", "product_id")] == [
        "best",
        "x",
        "best",
        "y",
        "best",
        "x",
    ]
