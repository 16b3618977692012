"""Decoding text that should hold exactly one JSON object."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_END = "_end"


def parse_object(df: DataFrame, text: str, schema: T.StructType, name: str) -> DataFrame:
    """Add ``name``: column ``text`` decoded as one JSON object, else NULL.

    Spark's JSON reader stops behind the first value and so accepts whatever
    follows it. Here the text is read as the first element of an array that
    ends in a marker, and counts only if the marker comes second. A property
    of another type than ``schema`` gives it is NULL; the others keep their
    values.

    The text is parsed once per row. Filters on a projected column are pushed
    below the projection with the expression substituted, so every later
    predicate would parse again; a column from a one-element generator stays
    an attribute that predicates cannot see through.
    """
    marked = T.ArrayType(T.StructType([*schema.fields, T.StructField(_END, T.IntegerType())]))
    parsed = F.from_json(F.concat(F.lit("["), F.col(text), F.lit(f',{{"{_END}":1}}]')), marked)
    parts = f"_{name}_parts"
    whole = (F.size(parts) == 2) & (F.get(parts, 1)[_END] == 1)
    return (df.select("*", F.inline(F.array(F.struct(parsed.alias(parts)))))
            .withColumn(name, F.when(whole, F.get(parts, 0).dropFields(_END))).drop(parts))


def last_of_each_key(entries: Column) -> Column:
    """A map decoded from JSON with each repeated key once, holding its last value."""
    keys = F.map_keys(entries)
    last = F.filter(F.map_entries(entries), lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"]))
    return F.when(F.size(F.array_distinct(keys)) < F.size(keys), F.map_from_entries(last)).otherwise(entries)
