"""Estimate the probability that an ad event is a click.

The model uses hierarchical shrinkage: the advertiser's click share is shrunk towards the global share, the product's
share at other advertisers towards that estimate, and the advertiser-product pair's share towards the result. A level
with no events falls back to the previous one, so unseen products and advertisers also get a probability. Each level's
prior strength is tuned on the last days of the training period.
"""

import json
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, log, log1p

from adshelf.learning.scorecard import Scorecard
from adshelf.operators.counts import count_ad_events, sum_columns
from adshelf.operators.joins import skew_safe_join
from adshelf.schemas import ADVERTISER_PRODUCT
from adshelf.sources.files import join_path, read_text, write_text
from adshelf.sources.formats import write_table
from adshelf.sources.scratch import materialize

# Grouping keys and candidate prior strengths (pseudo-counts) for each level.
_LEVELS = {
    "advertiser": ["advertiser_id"],
    "product": ["product_id"],
    "pair": ADVERTISER_PRODUCT,
}
_PRIOR_STRENGTH_GRID = {
    "advertiser": [30, 300],
    "product": [10, 100, 3000],
    "pair": [10, 30, 100, 1000],
}
_DEFAULT_PRIOR_STRENGTH = 30
_VALIDATION_DAYS = 7


@dataclass(frozen=True)
class ClickModel:
    """Training counts per advertiser and product, their totals, and each level's prior strength."""

    evidence: DataFrame
    clicks: int
    events: int
    strengths: dict[str, int]

    @classmethod
    def fit(cls, counts: DataFrame, cutoff: date) -> "ClickModel":
        """Fit the model on clicks and impressions per product-day before ``cutoff``."""
        validation_start = cutoff - timedelta(days=_VALIDATION_DAYS)
        train_df = counts.filter(col("date") < cutoff)
        totals = train_df.agg(F.sum("clicks"), F.sum(_event_count())).first()
        clicks, events = (total or 0 for total in totals)

        is_validation = col("date") >= validation_start
        grid = _with_level_counts(
            _aggregate_by_pair(train_df.filter(is_validation)),
            _aggregate_by_pair(train_df.filter(~is_validation)),
        )
        for level in _LEVELS:
            grid = grid.withColumn(level, explode(lit(_PRIOR_STRENGTH_GRID[level])))
        grid = grid.withColumn(
            "probability",
            _click_probability(clicks, events, {name: col(name) for name in _LEVELS}),
        )
        losses = grid.groupBy(*_LEVELS).agg(_log_loss(col("probability")).alias("loss"))
        best = losses.orderBy("loss", *_LEVELS).first()
        strengths = {
            level: best[level] if best else _DEFAULT_PRIOR_STRENGTH for level in _LEVELS
        }
        return cls(_aggregate_by_pair(train_df), clicks, events, strengths)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClickModel":
        """Load a saved model."""
        settings = json.loads(read_text(spark, join_path(path, "settings.json")))
        return cls(spark.read.parquet(join_path(path, "evidence")), **settings)

    def save(self, path: str) -> None:
        """Save the model to a directory."""
        write_table(self.evidence, join_path(path, "evidence"))
        settings = {
            "clicks": self.clicks,
            "events": self.events,
            "strengths": self.strengths,
        }
        write_text(
            self.evidence.sparkSession,
            join_path(path, "settings.json"),
            json.dumps(settings),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``probability`` column, strictly between 0 and 1, using only each row's advertiser and product."""
        probability = _click_probability(self.clicks, self.events, self.strengths)
        return _with_level_counts(df, self.evidence).select(
            *df.columns, probability.alias("probability")
        )


def train_and_score(
    ads: DataFrame, active: DataFrame | None, start: date, end: date, model_path: str
) -> tuple[DataFrame, Scorecard]:
    """Train on the days before ``start``, save and reload the model, and score ``start`` through ``end``.

    The baseline always predicts the click share of the training events.
    """
    counts = materialize(count_ad_events(ads, active).filter(col("date") <= end))
    ClickModel.fit(counts, start).save(model_path)
    model = ClickModel.load(ads.sparkSession, model_path)
    scored = materialize(model.predict(counts.filter(col("date") >= start)))
    baseline = lit(_global_click_share(model.clicks, model.events))
    losses = scored.agg(_log_loss(col("probability")), _log_loss(baseline)).first()
    return scored, Scorecard("log loss per event", *losses)


def _event_count() -> Column:
    return col("clicks") + col("impressions")


def _aggregate_by_pair(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*ADVERTISER_PRODUCT).agg(
        *sum_columns("clicks", "impressions")
    )


def _with_level_counts(df: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """Add ``LEVEL_clicks`` and ``LEVEL_events`` for every level, defaulting to 0 for unmatched keys."""
    for level, keys in _LEVELS.items():
        clicks = f"{level}_clicks"
        events = f"{level}_events"
        totals = pair_counts.groupBy(*keys).agg(
            F.sum("clicks").alias(clicks), F.sum(_event_count()).alias(events)
        )
        df = skew_safe_join(df, totals, keys, "left").fillna(0, [clicks, events])
    return df


def _global_click_share(clicks: int, events: int) -> float:
    """Return the overall click share, with Laplace smoothing if it would be 0, 1 or undefined."""
    return clicks / events if 0 < clicks < events else (clicks + 1) / (events + 2)


def _click_probability(
    total_clicks: int, total_events: int, strengths: dict[str, Column] | dict[str, int]
) -> Column:
    estimate = lit(_global_click_share(total_clicks, total_events))
    for level in _LEVELS:
        clicks = col(f"{level}_clicks")
        events = col(f"{level}_events")
        if level == "product":
            clicks = clicks - col("pair_clicks")
            events = events - col("pair_events")
        estimate = (clicks + strengths[level] * estimate) / (events + strengths[level])
    return estimate


def _log_loss(probability: Column) -> Column:
    """Return an aggregate expression for the mean log loss per event."""
    row_loss = -col("clicks") * log(probability) - col("impressions") * log1p(
        -probability
    )
    return F.sum(row_loss) / F.sum(_event_count())
