"""Queries over the published lists. They cover all keys by default; passing a key filters the scan."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from adshelf.operators import lists
from adshelf.operators.lookups import query_lists
from adshelf.queries.defaults import DAY
from adshelf.queries.shared_sql import LIST_CTES
from adshelf.schemas import CTR_MODEL, LIST_LENGTH, LOOKBACK_DAYS
from adshelf.sources.inputs import InputTables

_WEEK_BEFORE = DAY - timedelta(days=LOOKBACK_DAYS)

_PRODUCT_REACH = """
SELECT product_id, count(DISTINCT advertiser_id) AS n_advertisers, count(DISTINCT date) AS n_days,
       max(date) AS last_date
FROM recommendations
WHERE modelo = :modelo AND date BETWEEN :first AND :last
GROUP BY product_id
"""


def recommendation_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    advertiser_id: str | None = None,
    day: date | None = None,
    modelo: str | None = None,
) -> DataFrame:
    """Return each advertiser's ordered product list per day and model."""
    filtered_lists = lists.filter_lists(
        InputTables(spark, data_dir).lists, advertiser_id, day, modelo
    )
    return lists.format_product_lists(lists.collect_product_arrays(filtered_lists))


RECOMMENDATION_LISTS_SQL = f"WITH {LIST_CTES} SELECT * EXCLUDE (ids) FROM lists"


def recommendation_history(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = DAY,
    lookback_days: int = LOOKBACK_DAYS,
    advertiser_id: str | None = None,
    modelo: str | None = None,
) -> DataFrame:
    """Return each advertiser's lists per model for ``day`` and the preceding ``lookback_days`` days."""
    filtered_lists = lists.filter_lists(
        InputTables(spark, data_dir).lists, advertiser_id, modelo=modelo
    )
    return lists.collect_list_history(filtered_lists, day, lookback_days)


RECOMMENDATION_HISTORY_SQL = f"""
WITH {LIST_CTES}
SELECT advertiser_id, modelo, list(struct_pack(date := date, products := ids) ORDER BY date) AS results
FROM lists WHERE date BETWEEN '2023-04-21' AND '2023-04-28' GROUP BY ALL
"""


def advertiser_stats(
    spark: SparkSession, data_dir: str, *, modelo: str | None = None
) -> DataFrame:
    """List and count the advertisers with at least one recommendation."""
    return lists.enumerate_advertisers(
        lists.filter_lists(InputTables(spark, data_dir).lists, modelo=modelo)
    )


ADVERTISER_STATS_SQL = """
SELECT advertiser_id, row_number() OVER (ORDER BY advertiser_id) AS position, count(*) OVER () AS n_advertisers
FROM published_lists GROUP BY advertiser_id
"""


def advertiser_list_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the published dates and distinct product count for each advertiser and model."""
    return lists.advertiser_summary(InputTables(spark, data_dir).lists)


ADVERTISER_LIST_SUMMARY_SQL = """
SELECT advertiser_id, modelo, count(DISTINCT date) AS n_days, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT product_id) AS n_products
FROM published_lists GROUP BY ALL
"""


def model_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    advertiser_id: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Return the products recommended by both models per advertiser and day, ordered by CTR rank."""
    return lists.format_product_lists(
        lists.overlap(
            lists.filter_lists(InputTables(spark, data_dir).lists, advertiser_id, day)
        )
    )


MODEL_OVERLAP_SQL = f"WITH {LIST_CTES} SELECT * FROM shared"


def model_overlap_sorted(
    spark: SparkSession,
    data_dir: str,
    *,
    advertiser_id: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Return the products recommended by both models and no other, as a sorted array per advertiser and day."""
    return lists.exclusive_overlap(
        lists.filter_lists(InputTables(spark, data_dir).lists, advertiser_id, day)
    )


MODEL_OVERLAP_SORTED_SQL = """
SELECT date, advertiser_id, list(product_id ORDER BY product_id) AS product_id_list
FROM (
    SELECT date, advertiser_id, product_id FROM published_lists GROUP BY date, advertiser_id, product_id
    HAVING list(DISTINCT modelo ORDER BY modelo) = ['modelo_1', 'modelo_2']
) GROUP BY ALL
"""


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agreement metrics between the two models for each advertiser."""
    return lists.model_agreement(InputTables(spark, data_dir).lists)


MODEL_AGREEMENT_SQL = f"""
WITH {LIST_CTES}
SELECT advertiser_id, count(*) AS n_days, CAST(sum(len(list_intersect(a.ids, b.ids))) AS BIGINT) AS n_shared,
       avg(len(list_intersect(a.ids, b.ids)) / list_unique(a.ids || b.ids)) AS mean_jaccard,
       count(*) FILTER (a.ids[1] = b.ids[1]) AS n_same_top
FROM lists a JOIN lists b USING (date, advertiser_id) WHERE a.modelo = 'modelo_1' AND b.modelo = 'modelo_2' GROUP BY ALL
"""


def blended_lists(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Blend both models' rankings into one list per advertiser and day using a Borda count."""
    return lists.blend_models(InputTables(spark, data_dir).lists, k)


BLENDED_LISTS_SQL = f"""
WITH {LIST_CTES}, scored AS (
    SELECT date, advertiser_id, product_id, CAST(sum(21 - rank) AS BIGINT) AS points, count(*) AS n_models
    FROM entries WHERE rank <= 20 AND modelo IN ('modelo_1', 'modelo_2') GROUP BY ALL
)
SELECT date, advertiser_id, row_number() OVER (PARTITION BY date, advertiser_id ORDER BY points DESC, product_id)
       AS rank, product_id, points, n_models
FROM scored QUALIFY rank <= 20
"""


def parameter_sql_over_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    modelo: str = CTR_MODEL,
    first: date = _WEEK_BEFORE,
    last: date = DAY,
) -> DataFrame:
    """Count the distinct advertisers and days per recommended product using a parameterized SQL query."""
    return query_lists(
        InputTables(spark, data_dir).lists,
        _PRODUCT_REACH,
        {"modelo": modelo, "first": first, "last": last},
    )


PARAMETER_SQL_OVER_LISTS_SQL = """
SELECT product_id, count(DISTINCT advertiser_id) AS n_advertisers, count(DISTINCT date) AS n_days,
       max(date) AS last_date
FROM published_lists WHERE modelo = 'modelo_1' AND date BETWEEN '2023-04-21' AND '2023-04-28' GROUP BY ALL
"""
