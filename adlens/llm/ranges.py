"""Rows in the order of an id, dealt over tasks, and running totals over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, by: list[str], part: str, order: list[str], size: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``size`` over all earlier rows with the same ``by``.

    Rows come in order of ``part``, then ``order``.  Totals of the parts are
    summed first, one row for each, so no task sees more than one part's rows.
    """
    totals = rows.groupBy(*by, part).agg(F.sum(size).alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy(*by).orderBy(part).rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select(*by, part, F.coalesce(before, F.lit(0)).alias("_before"))
    inside = F.sum(size).over(Window.partitionBy(*by, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    numbered = rows.withColumn("_inside", F.coalesce(inside, F.lit(0)))
    return numbered.join(totals, [numbered[k].eqNullSafe(totals[k]) for k in [*by, part]]) \
        .select(*[numbered[c] for c in rows.columns], (F.col("_before") + F.col("_inside")).cast("long").alias(name))
