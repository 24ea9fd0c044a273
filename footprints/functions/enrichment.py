"""Enrichment mappings usable from the DataFrame API and by name from SQL.

The SQL versions are registered as SQL functions (``CREATE TEMPORARY FUNCTION ...
RETURN expr``). Spark inlines their bodies into the calling query, so they run as
ordinary expressions: no Python worker, and constant folding still applies.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

OPEN = "OPEN"
FULFILLED = "FULFILLED"

_SQL_FUNCTIONS = {
    "order_status_label": (
        "(status STRING) RETURNS STRING "
        f"RETURN CASE WHEN status = 'O' THEN '{OPEN}' ELSE '{FULFILLED}' END"
    ),
    "constant_flag": "() RETURNS BOOLEAN RETURN true",
}


def order_status_label(status: Column) -> Column:
    """'OPEN' for exactly 'O'; 'FULFILLED' for anything else, NULL included."""
    return F.when(F.coalesce(status == "O", F.lit(False)), F.lit(OPEN)).otherwise(F.lit(FULFILLED))


def constant_flag() -> Column:
    """An always-true boolean column."""
    return F.lit(True)


def null_to_empty(value: Column) -> Column:
    """The value as text, with NULL turned into ''."""
    return F.coalesce(value.cast("string"), F.lit(""))


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Make the mappings callable by name in SQL over any table of this session."""
    for name, body in _SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(_SQL_FUNCTIONS)
