"""Helpers for building small test tables."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adshelf import schemas
from adshelf.operators.logs import union_logs

SCHEMAS = {
    "ads_views": schemas.AD_EVENTS,
    "product_views": schemas.PRODUCT_VIEWS,
    "active_advertisers": schemas.ACTIVE_ADVERTISERS,
    "published_lists": schemas.LIST_EXPORT,
    "api_requests": schemas.API_REQUESTS,
    "log_files": schemas.UPLOADS,
}

APRIL_27, APRIL_28, APRIL_29 = (date(2023, 4, day) for day in (27, 28, 29))

# Day, advertiser, product, clicks, impressions and views. A and B are active, Z is not.
TRAFFIC = [
    (APRIL_27, "A", "p1", 1, 2, 3),
    (APRIL_27, "A", "p2", 1, 4, 0),
    (APRIL_27, "A", "p3", 0, 3, 0),
    (APRIL_27, "B", "p4", 1, 1, 1),
    (APRIL_28, "A", "p1", 1, 2, 3),
    (APRIL_28, "A", "p2", 0, 0, 2),
    (APRIL_28, "A", "p3", 2, 4, 2),
    (APRIL_28, "A", "p4", 1, 0, 1),
    (APRIL_28, "B", "p5", 3, 2, 0),
    (APRIL_28, "B", "p6", 0, 1, 0),
    (APRIL_28, "B", "p7", 0, 0, 1),
    (APRIL_28, "Z", "p1", 5, 5, 9),
]

# Expected top-2 product lists for TRAFFIC, computed by hand.
EXPECTED_TOP_2_LISTS = {
    (APRIL_27, "A", "modelo_1"): ["p1", "p2"],
    (APRIL_27, "A", "modelo_2"): ["p1"],
    (APRIL_27, "B", "modelo_1"): ["p4"],
    (APRIL_27, "B", "modelo_2"): ["p4"],
    (APRIL_28, "A", "modelo_1"): ["p4", "p1"],
    (APRIL_28, "A", "modelo_2"): ["p1", "p2"],
    (APRIL_28, "B", "modelo_1"): ["p5", "p6"],
    (APRIL_28, "B", "modelo_2"): ["p7"],
}


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all six input tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_event_rows(
    traffic: Iterable[Sequence], received_at: datetime | None = None
) -> tuple[list, list]:
    """Expand counts into ad and view log rows. ``received_at`` defaults to noon on the event date."""
    ads, views = [], []
    for day, advertiser, product, clicks, impressions, n_views in traffic:
        received = received_at or datetime(day.year, day.month, day.day, 12)
        event_types = ["click"] * clicks + ["impression"] * impressions
        ads += [
            (advertiser, product, event_type, day.isoformat(), received)
            for event_type in event_types
        ]
        views += [
            (advertiser, product, f"{day.day}/{day.month}/{day.year}", received)
        ] * n_views
    return ads, views


def make_logs(
    spark: SparkSession,
    traffic: Iterable[Sequence],
    received_at: datetime | None = None,
) -> list[DataFrame]:
    ads, views = make_event_rows(traffic, received_at)
    return [
        make_df(spark, schemas.AD_EVENTS, ads),
        make_df(spark, schemas.PRODUCT_VIEWS, views),
    ]


def make_stacked_logs(
    spark: SparkSession,
    traffic: Iterable[Sequence],
    received_at: datetime | None = None,
) -> DataFrame:
    return union_logs(*make_logs(spark, traffic, received_at))


def make_advertisers_df(spark: SparkSession, *ids: str | None) -> DataFrame:
    return make_df(
        spark, schemas.ACTIVE_ADVERTISERS, [(advertiser,) for advertiser in ids]
    )


def make_lists_df(spark: SparkSession, lists: dict[tuple, Sequence[str]]) -> DataFrame:
    entries = [
        (*key, rank, product)
        for key, products in lists.items()
        for rank, product in enumerate(products, 1)
    ]
    return make_df(spark, schemas.RECOMMENDATIONS, entries)


def collect_lists(recommendations: DataFrame) -> dict[tuple, list[str]]:
    """Collect recommendations into product lists by key, asserting that ranks are consecutive from 1."""
    lists = {}
    for row in sorted(recommendations.collect(), key=lambda row: row.rank):
        products = lists.setdefault((row.date, row.advertiser_id, row.modelo), [])
        products.append(row.product_id)
        assert row.rank == len(products)
    return lists


def filter_lists_by_day(
    lists: dict[tuple, list[str]], day: date
) -> dict[tuple, list[str]]:
    return {key: products for key, products in lists.items() if key[0] == day}


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*"))


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
