"""Reading and writing plain files in the shared folder from inside Spark tasks.

Every file gets a name of its own for each attempt at a task. Only the names that a finished task
returned are read later, so a task that is repeated after a lost executor leaves nothing wrong.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address, and the folder's path in it."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def new_name(prefix: str, ending: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}{ending}"


def with_running_total(parts: DataFrame, part: str, order: str, amount: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``amount`` over all rows before this one in (part, order).

    Sums within a part and over parts are kept apart, so that no task sees more than one row for
    each part or the rows of one part.
    """
    sums = parts.groupBy(part).agg(F.sum(amount).alias("_sum"))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select(part, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    within = Window.partitionBy(part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (parts.join(bases, part)
            .withColumn(total, F.col("_base") + F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .drop("_base"))
