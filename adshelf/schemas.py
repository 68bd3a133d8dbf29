"""Shared constants, key columns and table schemas."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Names of the two event logs.
ADS_LOG = "ads_views"
VIEWS_LOG = "product_views"

# Ad event types used to compute the click-through rate.
CLICK = "click"
IMPRESSION = "impression"

# Labels under which the two models are published.
CTR_MODEL = "modelo_1"
VIEWS_MODEL = "modelo_2"
MODELS = [CTR_MODEL, VIEWS_MODEL]

# Maximum products per list, and the history lookback in days before the requested date.
LIST_LENGTH = 20
LOOKBACK_DAYS = 7

ADVERTISER_DAY = ["date", "advertiser_id"]
ADVERTISER_MODEL = ["advertiser_id", "modelo"]
ADVERTISER_PRODUCT = ["advertiser_id", "product_id"]
PRODUCT_DAY = ["date", "advertiser_id", "product_id"]
LIST_KEY = ["date", "advertiser_id", "modelo"]
LIST_ENTRY_KEY = [*LIST_KEY, "product_id"]

TEXT = StringType()
DATE = DateType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()


def table_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


AD_EVENTS = table_schema(
    advertiser_id=TEXT, product_id=TEXT, type=TEXT, date=TEXT, received_at=TIMESTAMP_NTZ
)
PRODUCT_VIEWS = table_schema(
    advertiser_id=TEXT, product_id=TEXT, date=TEXT, received_at=TIMESTAMP_NTZ
)
ACTIVE_ADVERTISERS = table_schema(advertiser_id=TEXT)
API_REQUESTS = table_schema(
    request_id=BIGINT,
    requested_at=TIMESTAMP_NTZ,
    endpoint=TEXT,
    advertiser_id=TEXT,
    date=TEXT,
    modelo=TEXT,
)
UPLOADS = table_schema(
    file_id=BIGINT, file_name=TEXT, log_name=TEXT, received_at=TIMESTAMP_NTZ, body=TEXT
)

# Exported lists are ordered only by row number; stored recommendations have an explicit rank column.
LIST_EXPORT = table_schema(
    row_no=BIGINT, date=DATE, advertiser_id=TEXT, product_id=TEXT, modelo=TEXT
)
RECOMMENDATIONS = table_schema(
    date=DATE, advertiser_id=TEXT, modelo=TEXT, rank=BIGINT, product_id=TEXT
)
TRAFFIC_COUNTS = table_schema(
    date=DATE,
    advertiser_id=TEXT,
    product_id=TEXT,
    clicks=BIGINT,
    impressions=BIGINT,
    views=BIGINT,
)

LOG_SCHEMAS = {ADS_LOG: AD_EVENTS, VIEWS_LOG: PRODUCT_VIEWS}
