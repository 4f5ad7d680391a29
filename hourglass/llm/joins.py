"""Joins with a side that is usually small but has no bound."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000


def if_small(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Narrow ``rows``, marked for broadcast if counting them shows at most ``most``.

    More rows are joined as Spark sees fit, by shuffling.  The rows are counted,
    so they should be stored or cheap to compute.
    """
    return F.broadcast(rows) if rows.count() <= most else rows
