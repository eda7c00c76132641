"""Table tools for analysts: facet menus, facet filtering and profiles.

They work on any table; the queries below apply them to the delivered
sales records and catalogue.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators.facets import discover_facets, filter_facets
from aislewise.operators.profile import column_profile
from aislewise.sources.tables import read_source

# The facet choice used when none is given: loyalty-segment sales of two
# categories, plus sales whose category is missing.
DEFAULT_SELECTIONS: Mapping[str, Sequence[object | None]] = {
    "segment": ["Loyalty"],
    "category": ["Games", "Outdoor", None],
}


def discover_facets_query(spark: SparkSession, base_dir: str, table: str = "sales_records",
                          max_distinct: int = 50) -> DataFrame:
    return discover_facets(read_source(spark, base_dir, table), max_distinct)


def filter_facets_query(spark: SparkSession, base_dir: str, table: str = "sales_records",
                        selections: Mapping[str, Sequence[object | None]] | None = None) -> DataFrame:
    return filter_facets(read_source(spark, base_dir, table), DEFAULT_SELECTIONS if selections is None else selections)


def column_profile_query(spark: SparkSession, base_dir: str, table: str = "sales_records") -> DataFrame:
    return column_profile(read_source(spark, base_dir, table))


DISCOVER_FACETS_SQL = """
WITH v AS (
  SELECT 'category' AS column_name, category AS value FROM sales_records
  UNION ALL SELECT 'segment', segment FROM sales_records
  UNION ALL SELECT 'date_text', date_text FROM sales_records),
c AS (SELECT column_name, value, count(*) AS row_count FROM v GROUP BY ALL),
n AS (SELECT column_name, count(*) AS k FROM c GROUP BY column_name)
SELECT c.* FROM c JOIN n USING (column_name) WHERE k <= 50
"""

FILTER_FACETS_SQL = """
SELECT * FROM sales_records
WHERE segment IN ('Loyalty') AND (category IN ('Games', 'Outdoor') OR category IS NULL)
"""
