"""Numbers and running sums over a table in an order, without gathering it."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.sources.workspace import stored

#: Bits of a row's number within its range.
_WITHIN = 33


def _before(rows: DataFrame, part: Column, total: Column) -> Column:
    """The sum of ``total`` over all ranges before the row's own. The driver gets
    one number for each range."""
    sums = {r.part: r.total for r in rows.groupBy(part.alias("part")).agg(total.alias("total")).collect()}
    before = list(accumulate((sums.get(i, 0) for i in range(max(sums, default=0) + 1)), initial=0))
    return F.get(F.lit(before), part.cast("int")).cast("long")


def ranked(rows: DataFrame, *order: str, value: str | None = None, name: str = "ranked-rows") -> DataFrame:
    """Add ``place``, the number of each row from 0 on in the order of the given
    columns, and with a ``value`` also ``before``, the sum of this column over all
    rows before. Ranges of rows are sorted apart."""
    in_order = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = stored(in_order.withColumn("place", F.monotonically_increasing_id()), name)
    part = F.shiftright("place", _WITHIN)
    if value is not None:
        within = F.sum(value).over(Window.partitionBy(part).orderBy("place")) - F.col(value)
        numbered = numbered.withColumn("before", _before(numbered, part, F.sum(value)) + within)
    return numbered.withColumn("place", _before(numbered, part, F.count("*")) + F.col("place").bitwiseAND((1 << _WITHIN) - 1))
