"""Streaming jobs that compute click-through rates, recommendation lists and event counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_sub,
    greatest,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    struct,
    when,
)

from adshelf.functions.dates import explode_date_offsets, add_hours
from adshelf.functions.rates import reported_ctr
from adshelf.operators.counts import (
    count_ad_events,
    count_traffic,
    count_views,
    sum_columns,
)
from adshelf.operators.logs import is_view, filter_active, filter_valid_rows
from adshelf.operators.models import build_recommendations_from_counts
from adshelf.schemas import (
    ADVERTISER_DAY,
    BIGINT,
    CLICK,
    DATE,
    DOUBLE,
    LIST_LENGTH,
    LOOKBACK_DAYS,
    TIMESTAMP_NTZ,
    PRODUCT_DAY,
    RECOMMENDATIONS,
    TEXT,
    TRAFFIC_COUNTS,
    table_schema,
)
from adshelf.sources.day_tables import BatchLedger
from adshelf.streaming.base import TotalsJob

_PRODUCT_DAY_FIELDS = {"date": DATE, "advertiser_id": TEXT, "product_id": TEXT}


class LiveCtr(TotalsJob):
    """Computes daily click-through rates per product from the ad stream.

    A day closes ``cutoff_hours`` after its start. Lateness is based on each row's ``received_at`` rather than a
    watermark, so the result does not depend on batch boundaries. Rows with a null ``received_at`` count as on time.
    """

    table_name = "rates"
    result_schema = table_schema(
        **_PRODUCT_DAY_FIELDS, clicks=BIGINT, impressions=BIGINT, ctr=DOUBLE
    )
    totals_schema = table_schema(
        **_PRODUCT_DAY_FIELDS, clicks=BIGINT, impressions=BIGINT
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        active: DataFrame,
        cutoff_hours: int = 72,
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, root, buckets)
        event_schema = table_schema(
            **_PRODUCT_DAY_FIELDS, type=TEXT, received_at=TIMESTAMP_NTZ
        )
        self.too_late = BatchLedger(spark, self._path("too_late"), event_schema)
        self.active = active
        self.cutoff_hours = cutoff_hours

    def _reduce(self, batch: DataFrame) -> DataFrame:
        # Give each row past the cutoff a unique grouping key so that the aggregation preserves it as a separate row.
        is_too_late = col("received_at") >= add_hours(col("date"), self.cutoff_hours)
        events = filter_valid_rows(batch).withColumn(
            "serial", monotonically_increasing_id()
        )
        events = events.withColumn(
            "late", when(is_too_late, struct("type", "received_at", "serial"))
        )
        return count_ad_events(events, self.active, by=[*PRODUCT_DAY, "late"])

    def _merge(self, batch_totals: DataFrame, batch_id: int) -> None:
        self.too_late.record(
            batch_totals.filter(isnotnull("late")).select(*PRODUCT_DAY, "late.*"),
            batch_id,
        )
        super()._merge(batch_totals.filter(isnull("late")).drop("late"), batch_id)

    def _add_up(self, partial_totals: DataFrame) -> DataFrame:
        return partial_totals.groupBy(*PRODUCT_DAY).agg(
            *sum_columns("clicks", "impressions")
        )

    def _derive(self, totals: DataFrame) -> DataFrame:
        return totals.withColumn("ctr", reported_ctr())


class LiveRecommendations(TotalsJob):
    """Builds both models' daily recommendation lists from the unioned event streams.

    Partitions that receive new rows are re-ranked and republished.
    """

    table_name = "recommendations"
    result_schema = RECOMMENDATIONS
    totals_schema = TRAFFIC_COUNTS

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        active: DataFrame,
        k: int = LIST_LENGTH,
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, root, buckets)
        self.active = active
        self.k = k

    def _reduce(self, batch: DataFrame) -> DataFrame:
        return count_traffic(batch, self.active)

    def _add_up(self, partial_totals: DataFrame) -> DataFrame:
        return partial_totals.groupBy(*PRODUCT_DAY).agg(
            *sum_columns("clicks", "impressions", "views")
        )

    def _derive(self, totals: DataFrame) -> DataFrame:
        return build_recommendations_from_counts(totals, self.k)


class SlidingViews(TotalsJob):
    """Counts views per advertiser in sliding windows of ``lookback_days + 1`` days, with a one-day slide.

    Views are pre-aggregated by day before being exploded into windows, which are partitioned by end date.
    """

    table_name = "windows"
    result_schema = table_schema(
        advertiser_id=TEXT, window_start=DATE, date=DATE, views=BIGINT
    )
    totals_schema = table_schema(date=DATE, advertiser_id=TEXT, views=BIGINT)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        active: DataFrame,
        lookback_days: int = LOOKBACK_DAYS,
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, root, buckets)
        self.active = active
        self.lookback_days = lookback_days

    def read(self) -> DataFrame:
        return self.table.read().withColumnRenamed("date", "window_end")

    def _reduce(self, batch: DataFrame) -> DataFrame:
        daily_views = count_views(batch, self.active, by=ADVERTISER_DAY)
        return self._add_up(
            daily_views.withColumn(
                "date", explode_date_offsets(col("date"), 0, self.lookback_days)
            )
        )

    def _add_up(self, partial_totals: DataFrame) -> DataFrame:
        return partial_totals.groupBy(*ADVERTISER_DAY).agg(*sum_columns("views"))

    def _derive(self, totals: DataFrame) -> DataFrame:
        return totals.withColumn("window_start", date_sub("date", self.lookback_days))


class ClickedAndViewed(TotalsJob):
    """Finds products that were both clicked and viewed on the same day in the unioned event streams.

    Uses conditional aggregation instead of a stream-stream join, which would pair every click with every view.
    """

    table_name = "matches"
    result_schema = table_schema(
        **_PRODUCT_DAY_FIELDS, clicks=BIGINT, views=BIGINT, matched_at=TIMESTAMP_NTZ
    )
    totals_schema = table_schema(
        **_PRODUCT_DAY_FIELDS,
        clicks=BIGINT,
        views=BIGINT,
        first_click=TIMESTAMP_NTZ,
        first_view=TIMESTAMP_NTZ
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        active: DataFrame,
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, root, buckets)
        self.active = active

    def _reduce(self, batch: DataFrame) -> DataFrame:
        events = filter_valid_rows(batch).filter(is_view() | (col("type") == CLICK))
        counts = events.groupBy(*PRODUCT_DAY).agg(
            count_if(~is_view()).alias("clicks"),
            count_if(is_view()).alias("views"),
            F.min(when(~is_view(), col("received_at"))).alias("first_click"),
            F.min(when(is_view(), col("received_at"))).alias("first_view"),
        )
        return filter_active(counts, self.active)

    def _add_up(self, partial_totals: DataFrame) -> DataFrame:
        min_timestamps = [
            F.min(column).alias(column) for column in ("first_click", "first_view")
        ]
        return partial_totals.groupBy(*PRODUCT_DAY).agg(
            *sum_columns("clicks", "views"), *min_timestamps
        )

    def _derive(self, totals: DataFrame) -> DataFrame:
        matches = totals.filter((col("clicks") > 0) & (col("views") > 0))
        return matches.withColumn("matched_at", greatest("first_click", "first_view"))
