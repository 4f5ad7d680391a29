"""Gapless row numbers within groups of any size.

A window over a whole group would sort it in one task.  Here each group is
divided into cells of bounded size by a hash; rows are numbered within their
cell and moved up by the sizes of the cells before it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CELL = 50_000


def number_rows(rows: DataFrame, group: str, first: Column, spread: list[str], name: str, total: int) -> DataFrame:
    """Add ``name``, counting from 0 in each ``group``, rows with the smaller ``first`` before others.

    ``spread`` names the columns that divide and order rows otherwise, and
    ``total`` is the number of rows, from which the number of cells follows.
    """
    cells = max(1, total // ROWS_PER_CELL)
    placed = rows.withColumns({"__first": first, "__cell": F.pmod(F.xxhash64(*spread), F.lit(cells))})
    keys = [group, "__first", "__cell"]
    before = Window.partitionBy(group).orderBy("__first", "__cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(*keys).agg(F.count("*").alias("__n"))
                     .select(*keys, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before")))
    inner = F.row_number().over(Window.partitionBy(*keys).orderBy(*spread))
    return (placed.withColumn("__inner", inner).join(offsets, keys)
                  .withColumn(name, F.col("__before") + F.col("__inner") - 1)
                  .drop("__first", "__cell", "__inner", "__before"))
