"""Running totals over any number of rows, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 100_000


def running_total(rows: DataFrame, amount: str, by: list[str], bucket: Column, order: list[Column], before: str) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over the earlier rows of the same ``by``.

    ``bucket`` must rise with ``order`` and hold a bounded number of rows.  Bucket
    totals give each bucket's starting point, so only the rows of one bucket are
    sorted together.
    """
    rows = rows.withColumn("_bucket", bucket)
    groups = [F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"_k{i}") for i, k in enumerate(by)]
    missing = [F.col(k).isNull().alias(f"_m{i}") for i, k in enumerate(by)]
    rows = rows.select("*", *groups, *missing)
    keys = [*[f"_k{i}" for i in range(len(by))], *[f"_m{i}" for i in range(len(by))], "_bucket"]
    earlier = Window.partitionBy(*keys[:-1]).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys).agg(F.sum(amount).alias("_total"))
    starts = starts.select(*keys, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_start") + F.coalesce(F.sum(amount).over(within), F.lit(0))
    return rows.join(starts, keys).withColumn(before, total).drop(*keys, "_start")
