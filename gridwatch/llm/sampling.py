"""Deterministic splits and bounded training samples."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: str = "doc_id") -> Column:
    """True for the fifth of the documents that models never learn from; a null id is never held out."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def sample_classes(rows: DataFrame, label: str, id_column: str, most: int | Mapping[object, int]) -> DataFrame:
    """About ``most`` rows of each value of ``label``, or all if there are fewer.

    ``most`` is one number for all values, or one for each.
    Whether a row is taken depends on a hash of its id and its class's size only.
    """
    sizes = rows.groupBy(label).agg(F.count(F.lit(1)).alias("class_size"))
    shares = {r[label]: (most[r[label]] if isinstance(most, Mapping) else most) / r["class_size"] for r in sizes.collect()}
    if not shares:
        return rows.limit(0)
    share = F.element_at(F.create_map(*(F.lit(x) for pair in shares.items() for x in pair)), F.col(label))
    return rows.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 30)) < share * float(1 << 30))
