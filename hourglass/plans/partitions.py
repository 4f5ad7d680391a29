"""Replace chosen partitions of a stored table, also by nothing."""

from pyspark.sql import DataFrame


def replace_partitions(rows: DataFrame, path: str, by: str, replaced: DataFrame, form: str = "parquet") -> None:
    """Store ``rows`` in the table at ``path`` in place of the partitions listed in ``replaced``.

    ``replaced`` has the column ``by``.  Partitions that only ``rows`` names are
    replaced too; all others stay.  A partition that gets no rows is left with an
    empty file.  ``rows`` must not be read from the same table: materialise them.
    """
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).format(form).save(path))
    emptied = replaced.select(by).distinct().join(rows.select(by).distinct(), by, "left_anti")
    nothing = rows.sparkSession.createDataFrame([], rows.drop(by).schema)
    for row in emptied.toLocalIterator():
        nothing.write.mode("overwrite").format(form).save(f"{path}/{by}={row[0]}")
