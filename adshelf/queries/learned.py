"""Models trained on the logs. Models evaluated on held-out days write their metrics to ``output/scorecards``."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from adshelf.learning import (
    clicks,
    day_effects,
    exploration,
    forecast,
    segments,
    smoothing,
    suggestions,
)
from adshelf.queries.defaults import FIRST_DAY, LAST_DAY, LAST_WEEK_START
from adshelf.queries.shared_sql import LIST_CTES, LOG_CTES
from adshelf.schemas import LIST_LENGTH
from adshelf.sources.inputs import InputTables
from adshelf.sources.workspace import Workspace

_LAST_TRAINING_DAY = LAST_WEEK_START - timedelta(days=1)


def smoothed_top_ctr(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Fit a click-through rate (CTR) prior and rank by smoothed CTR, so a single click does not dominate."""
    tables = InputTables(spark, data_dir)
    return smoothing.smoothed_top_ctr(tables.ads, tables.active, k)


def day_adjusted_ctr(
    spark: SparkSession, data_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Estimate each product's CTR, adjusted for advertiser-level day effects."""
    tables = InputTables(spark, data_dir)
    return day_effects.day_adjusted_ctr(tables.ads, tables.active, iterations)


DAY_ADJUSTED_CTR_SQL = f"""
WITH RECURSIVE {LOG_CTES}, fit AS (
    SELECT 0 AS step, * EXCLUDE (ctr), CAST(0 AS DOUBLE) AS rate, CAST(1 AS DOUBLE) AS factor
    FROM ad_counts WHERE impressions > 0
    UNION ALL
    SELECT * REPLACE (step + 1 AS step,
                      coalesce(sum(clicks) OVER a_day / nullif(sum(impressions * rate) OVER a_day, 0), 0) AS factor)
    FROM (
        SELECT * REPLACE (
            coalesce(sum(clicks) OVER a_product / nullif(sum(impressions * factor) OVER a_product, 0), 0) AS rate
        )
        FROM fit WHERE step < 10 WINDOW a_product AS (PARTITION BY advertiser_id, product_id)
    ) WINDOW a_day AS (PARTITION BY advertiser_id, date)
)
SELECT advertiser_id, product_id, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(impressions) AS BIGINT) AS impressions, max(rate) AS adjusted_ctr
FROM fit WHERE step = 10 GROUP BY advertiser_id, product_id
"""


def click_probability_model(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = LAST_WEEK_START,
    last: date = LAST_DAY,
    output: str | None = None,
) -> DataFrame:
    """Train on historical ad events and predict each product's click probability for the following days."""
    tables = InputTables(spark, data_dir)
    workspace = Workspace(spark, output)
    scored, scorecard = clicks.train_and_score(
        tables.ads, tables.active, first, last, workspace.path("click_model")
    )
    scorecard.report(workspace, "click_model")
    return scored


def view_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = FIRST_DAY,
    last: date = _LAST_TRAINING_DAY,
    output: str | None = None,
) -> DataFrame:
    """Train on daily views from ``first`` to ``last`` and forecast each product's views for the following week."""
    tables = InputTables(spark, data_dir)
    forecasts, scorecard = forecast.forecast_views(
        tables.views, tables.active, first, last
    )
    scorecard.report(Workspace(spark, output), "view_forecast")
    return forecasts


def advertiser_segments(
    spark: SparkSession, data_dir: str, *, n_segments: int = 4
) -> DataFrame:
    """Cluster active advertisers by the weekly seasonality of their product views."""
    tables = InputTables(spark, data_dir)
    return segments.segment_advertisers(tables.views, tables.active, n_segments)


def catalog_suggestions(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = LAST_WEEK_START,
    last: date = LAST_DAY,
    k: int = LIST_LENGTH,
    output: str | None = None,
) -> DataFrame:
    """Suggest products likely to be viewed next for each advertiser, based on similar advertisers."""
    tables = InputTables(spark, data_dir)
    suggested_products, scorecard = suggestions.suggest_products(
        tables.views, tables.active, first, last, k
    )
    scorecard.report(Workspace(spark, output), "suggestions")
    return suggested_products


def exploration_lists(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH, trial_places: int = 4
) -> DataFrame:
    """Return the published CTR lists with exploration slots for low-impression products with a high CTR upper bound."""
    tables = InputTables(spark, data_dir)
    return exploration.add_exploration_slots(
        tables.ads, tables.active, tables.lists, k, trial_places
    )


EXPLORATION_LISTS_SQL = f"""
WITH {LOG_CTES}, {LIST_CTES}, published AS (
    SELECT date, advertiser_id, product_id, rank AS place, 'published' AS role
    FROM entries SEMI JOIN active_advertisers USING (advertiser_id) WHERE modelo = 'modelo_1' AND rank <= 20
), evidence AS (
    SELECT l.date, l.advertiser_id, s.product_id, count(*) FILTER (is_click) AS clicks,
           count(*) FILTER (is_impression) AS impressions, CAST(1.96 AS DOUBLE) AS z
    FROM published l JOIN served s ON s.advertiser_id = l.advertiser_id AND s.date BETWEEN l.date - 7 AND l.date
    WHERE l.place = 1 AND NOT is_view GROUP BY 1, 2, 3
), trials AS (
    SELECT * EXCLUDE (z), 'trial' AS role,
           CASE WHEN clicks >= impressions THEN 1
                ELSE (clicks + z * z / 2 + z * sqrt(clicks * (impressions - clicks) / impressions + z * z / 4))
                     / (impressions + z * z) END AS upper_bound,
           row_number() OVER (PARTITION BY date, advertiser_id ORDER BY upper_bound DESC, clicks DESC, product_id)
           AS place
    FROM evidence ANTI JOIN published USING (date, advertiser_id, product_id) WHERE impressions < 30 QUALIFY place <= 4
), admitted AS (
    SELECT * FROM (SELECT * FROM published UNION ALL BY NAME SELECT * FROM trials)
    QUALIFY role = 'trial' OR place <= 20 - count(*) FILTER (role = 'trial') OVER (PARTITION BY date, advertiser_id)
)
SELECT date, advertiser_id, row_number() OVER (PARTITION BY date, advertiser_id ORDER BY role, place) AS rank,
       product_id, role, clicks, impressions, upper_bound
FROM admitted
"""
