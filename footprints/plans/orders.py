"""Order-status enrichment called by name from SQL over the ``orders`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footprints.functions.enrichment import register_sql_functions
from footprints.sources.tables import read_table


def order_status_enrichment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``o_orderkey, status_label, flag`` for every order, through the SQL functions."""
    register_sql_functions(spark)
    orders = read_table(spark, data_dir, "orders")
    return orders.selectExpr(
        "o_orderkey",
        "order_status_label(o_orderstatus) AS status_label",
        "constant_flag() AS flag",
    )


# Order-status labels and the constant flag (DuckDB over the same table).
ORDER_STATUS_ENRICHMENT_SQL = """
SELECT o_orderkey, CASE WHEN o_orderstatus = 'O' THEN 'OPEN' ELSE 'FULFILLED' END AS status_label, true AS flag
FROM orders
"""
