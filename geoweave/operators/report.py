"""Report helpers: a totals row appended to a result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

IS_TOTAL = "IS_TOTAL"
# Sums are exact in so many decimals, whatever the order in which rows arrive.
EXACT = T.DecimalType(38, 10)


def last_column_total(df: DataFrame):
    """Aggregate column: the sum of the last column (NULLs skipped), NULL when not numeric."""
    last = df.schema.fields[-1]
    if isinstance(last.dataType, T.NumericType):
        return F.sum(F.col(f"`{last.name}`").cast(EXACT)).cast("double")
    return F.lit(None).cast("double")


def with_totals_row(df: DataFrame, label: str = "Total", flag: bool = True) -> DataFrame:
    """Appends one row: ``label`` in the first column, the last column's total, NULL elsewhere.

    The first column is cast to string to hold the label. A non-numeric last
    column gets a NULL total. With ``flag`` an ``IS_TOTAL`` column tells the
    totals row apart. The total is one global aggregate (partial sums per
    partition, then one small merge).
    """
    fields = df.schema.fields
    first, last = fields[0], fields[-1]
    body = df.withColumn(first.name, F.col(f"`{first.name}`").cast("string"))
    numeric = isinstance(last.dataType, T.NumericType)
    total_expr = F.sum(F.col(f"`{last.name}`").cast(EXACT)) if numeric else F.lit(None)
    total = df.agg(total_expr.cast(last.dataType).alias(last.name))
    total = total.withColumn(first.name, F.lit(label))
    if flag:
        body = body.withColumn(IS_TOTAL, F.lit(False))
        total = total.withColumn(IS_TOTAL, F.lit(True))
    return body.unionByName(total, allowMissingColumns=True)
