"""Applying add, change and delete records to the sales table.

Applied in order, an add or a change leaves exactly the record of that line
and a delete leaves nothing, so the outcome for an id depends only on its
last operation.  The merge is therefore one aggregate (the latest line per
id, combined map-side) and one anti join against the current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.sources.tables import SALES_COLUMNS

SALES_NAMES = [n for n, _ in SALES_COLUMNS]


def one_row_per_id(sales: DataFrame) -> DataFrame:
    """Collapse repeated rows (copies of one sale) to one row per transaction_id."""
    return sales.dropDuplicates(["transaction_id"])


def last_operation(ops: DataFrame) -> DataFrame:
    """The latest record per id, by (month, line_no)."""
    latest = F.max(F.struct("month", "line_no", *SALES_NAMES)).alias("_last")
    return ops.groupBy("transaction_id").agg(latest).select(
        *[F.col(f"_last.{n}").alias(n) for n in SALES_NAMES])


def apply_operations(current: DataFrame, ops: DataFrame) -> DataFrame:
    """Upsert: ids touched by ``ops`` take their last record, or vanish when it is a delete."""
    last = last_operation(ops)
    untouched = current.select(*SALES_NAMES).join(last.select("transaction_id"), "transaction_id", "left_anti")
    upserts = last.where(F.col("record_status") != "D").select(*SALES_NAMES)
    return untouched.unionByName(upserts)
