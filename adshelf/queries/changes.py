"""Queries that track changes in the published lists over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adshelf.operators import changes
from adshelf.operators.lists import filter_lists
from adshelf.queries.shared_sql import LIST_CTES
from adshelf.sources.inputs import InputTables


def _new_products_sql(scope_predicate: str) -> str:
    return f"""
    SELECT date, modelo, advertiser_id, count(DISTINCT product_id) AS n_new,
           row_number() OVER (PARTITION BY date, modelo ORDER BY n_new DESC, advertiser_id) AS position
    FROM published_lists a
    WHERE NOT EXISTS (
        SELECT 1 FROM published_lists b WHERE b.date = a.date - 1 AND b.product_id = a.product_id AND {scope_predicate}
    ) GROUP BY date, modelo, advertiser_id"""


def new_products_global(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    modelo: str | None = None,
) -> DataFrame:
    """Count each advertiser's recommended products that were in no list the previous day, ranked descending."""
    return changes.count_new_products(
        InputTables(spark, data_dir).lists, "global", day, modelo
    )


NEW_PRODUCTS_GLOBAL_SQL = _new_products_sql("true")


def new_products_per_advertiser(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    modelo: str | None = None,
) -> DataFrame:
    """Count the products added to each advertiser's own list since the previous day, ranked descending."""
    return changes.count_new_products(
        InputTables(spark, data_dir).lists, "advertiser", day, modelo
    )


NEW_PRODUCTS_PER_ADVERTISER_SQL = _new_products_sql(
    "b.advertiser_id = a.advertiser_id AND b.modelo = a.modelo"
)


def list_size_variation(
    spark: SparkSession,
    data_dir: str,
    *,
    advertiser_id: str | None = None,
    modelo: str | None = None,
) -> DataFrame:
    """Rank advertisers by total absolute change in list size between consecutive published dates."""
    return changes.rank_by_size_variation(
        filter_lists(InputTables(spark, data_dir).lists, advertiser_id, modelo=modelo)
    )


LIST_SIZE_VARIATION_SQL = f"""
WITH {LIST_CTES}, steps AS (
    SELECT *, abs(lead(n_products) OVER (PARTITION BY modelo, advertiser_id ORDER BY date) - n_products) AS change
    FROM lists
)
SELECT modelo, advertiser_id,
       coalesce(list(struct_pack(date := date, change := change) ORDER BY date) FILTER (change IS NOT NULL), [])
       AS variations,
       CAST(coalesce(sum(change), 0) AS BIGINT) AS total,
       row_number() OVER (PARTITION BY modelo ORDER BY total DESC, advertiser_id) AS position
FROM steps GROUP BY modelo, advertiser_id
"""


def advertiser_turnover_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank advertisers by day-over-day list turnover across the full history."""
    return changes.rank_by_turnover(InputTables(spark, data_dir).lists)


_MOVES = """
moves AS (
    SELECT date, advertiser_id, modelo, product_id, a.rank AS previous_rank, b.rank
    FROM (SELECT * REPLACE (date + 1 AS date) FROM entries) a
    FULL JOIN entries b USING (date, advertiser_id, modelo, product_id)
    SEMI JOIN successors USING (date, advertiser_id, modelo)
)"""

ADVERTISER_TURNOVER_RANKING_SQL = f"""
WITH {LIST_CTES}, {_MOVES}
SELECT modelo, advertiser_id, count(DISTINCT date) AS n_days, count(rank) AS n_listed,
       count(*) FILTER (previous_rank IS NULL) AS n_new, n_new / n_listed AS turnover,
       row_number() OVER (PARTITION BY modelo ORDER BY turnover DESC, advertiser_id) AS position
FROM moves GROUP BY modelo, advertiser_id
"""


def rank_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a day-over-day change feed of products that entered, left, moved up, moved down or kept their rank."""
    return changes.classify_rank_changes(InputTables(spark, data_dir).lists)


RANK_MOVEMENTS_SQL = f"""
WITH {LIST_CTES}, {_MOVES}
SELECT *, CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left'
               WHEN rank < previous_rank THEN 'up' WHEN rank > previous_rank THEN 'down' ELSE 'same' END AS movement
FROM moves
"""


def recommendation_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each streak of consecutive days that a product stays in an advertiser's list."""
    return changes.find_product_streaks(InputTables(spark, data_dir).lists)


RECOMMENDATION_STREAKS_SQL = f"""
WITH {LIST_CTES}, starts AS (
    SELECT * FROM entries
    ANTI JOIN (SELECT * REPLACE (date + 1 AS date) FROM entries) USING (date, advertiser_id, modelo, product_id)
)
SELECT e.advertiser_id, e.modelo, e.product_id, s.date AS start_date, max(e.date) AS end_date, count(*) AS n_days,
       min(e.rank) AS best_rank
FROM entries e ASOF JOIN starts s
ON e.advertiser_id = s.advertiser_id AND e.modelo = s.modelo AND e.product_id = s.product_id AND e.date >= s.date
GROUP BY ALL
"""


def list_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps between each advertiser's consecutive published lists."""
    return changes.find_list_gaps(InputTables(spark, data_dir).lists)


LIST_GAPS_SQL = f"""
WITH {LIST_CTES}
SELECT modelo, advertiser_id, date, lead(date) OVER (PARTITION BY modelo, advertiser_id ORDER BY date) AS next_date,
       next_date - date - 1 AS missing_days
FROM lists QUALIFY missing_days > 0
"""
