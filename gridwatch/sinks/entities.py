"""Export rows as keyed entities (document-store layout) in JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROOT_NAME = "root"


def entity_rows(df: DataFrame, kind: str, namespace: str | None = None) -> DataFrame:
    """One entity per row under the shared ancestor ``(kind, "root")``.

    ``content`` is the row as a JSON object (timestamps as ISO-8601 UTC
    text). ``id`` is unique per output row, also for identical input rows:
    a digest of the content plus the row's position in the scan, which a
    re-run over the same input reproduces. No shuffle is needed.
    """
    content = F.to_json(F.struct(*df.columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                                                "ignoreNullFields": "false"})
    with_content = df.select(content.alias("content"))
    ident = F.concat_ws("-", F.substring(F.sha2(F.col("content"), 256), 1, 16),
                        F.monotonically_increasing_id().cast("string"))
    return with_content.select(
        F.lit(namespace).cast("string").alias("namespace"),
        F.lit(kind).alias("parent_kind"), F.lit(ROOT_NAME).alias("parent_name"),
        F.lit(kind).alias("kind"), ident.alias("id"), "content")


def write_entities(entities: DataFrame, target: str) -> None:
    """Append entities as JSON lines."""
    entities.write.mode("append").json(target)
