"""Landed API payloads made flat: nested records, typed entry lists and joined feeds.

Marketplace and catalogue APIs deliver nested JSON: an order with a list of
items, a product with a list of typed identifiers or fees. These operators
follow the schema rather than the data, so every partition is flattened the
same way and the output schema is known before any row is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def flatten_nested(df: DataFrame, sep: str = "_", explode: Sequence[str] | None = ()) -> DataFrame:
    """Expand structs into prefixed columns and lists into rows until nothing is nested.

    A struct column ``a`` with field ``b`` becomes ``a{sep}b``; a list column
    becomes one row per item (``explode_outer``: a row with an empty or null
    list is kept once, with nulls). Every item keeps its parent's columns.
    When one row holds several lists side by side, exploding them all would
    pair every item of one with every item of the other; ``explode`` then
    names the lists to expand (one after another, for lists nested in each
    other) and the remaining lists are kept as JSON text. With ``explode`` None
    they are all expanded, one row for each combination. Maps become JSON
    text. Dots in names become ``sep``.
    """
    while True:
        fields = df.schema.fields
        structs = [f for f in fields if isinstance(f.dataType, StructType)]
        if structs:
            cols = []
            for f in fields:
                if isinstance(f.dataType, StructType):
                    cols += [_q(f.name)[c.name].alias(f"{f.name}{sep}{c.name}".replace(".", sep))
                             for c in f.dataType.fields]
                else:
                    cols.append(_q(f.name).alias(f.name.replace(".", sep)))
            df = df.select(*cols)
            continue
        lists = [f.name for f in fields if isinstance(f.dataType, ArrayType)]
        maps = [f.name for f in fields if isinstance(f.dataType, MapType)]
        if maps:
            df = df.select(*[F.to_json(_q(f.name)).alias(f.name) if f.name in maps else _q(f.name)
                             for f in fields])
            continue
        if not lists:
            return df
        chosen = lists if len(lists) == 1 else [n for n in lists if explode is None or n in explode]
        target = chosen[0] if chosen else None
        # side-by-side lists not chosen for expansion stay as JSON text
        as_text = [n for n in lists if n not in chosen]
        df = df.select(*[
            F.explode_outer(_q(f.name)).alias(f.name) if f.name == target
            else (F.to_json(_q(f.name)).alias(f.name) if f.name in as_text else _q(f.name))
            for f in fields])


def extract_typed_entries(df: DataFrame, entries: str, type_field: str = "type", value_field: str = "value",
                          sum_types: Sequence[str] = (), first_types: Sequence[str] = (),
                          prefix: str = "") -> DataFrame:
    """Columns from a list of (type, value) entries: per-type sums and first values.

    ``entries`` is a list of structs, or a list of such lists (flattened
    first). Each type in ``sum_types`` gets the sum of its values (null when
    the type is absent), each type in ``first_types`` the value of its first
    entry (e.g. the first identifier of type EAN). Types are matched exactly;
    column names are ``prefix + type`` in lower case.
    """
    arr = F.col(entries)
    dtype = df.schema[entries].dataType
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, ArrayType):
        arr = F.flatten(arr)

    def of_type(t: str) -> Column:
        # a one-argument lambda: F.filter passes the index as a second argument
        return F.filter(arr, lambda x: x[type_field] == F.lit(t))

    cols = []
    for t in sum_types:
        hits = of_type(t)
        total = F.aggregate(hits, F.lit(0.0), lambda acc, x: acc + F.coalesce(x[value_field].cast("double"),
                                                                               F.lit(0.0)))
        cols.append(F.when(F.size(hits) > 0, total).alias(f"{prefix}{t}".lower()))
    for t in first_types:
        hits = of_type(t)
        cols.append(F.try_element_at(hits, F.lit(1))[value_field].alias(f"{prefix}{t}".lower()))
    return df.select("*", *cols)


def enrich_listings(base: DataFrame, feeds: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Left-join each feed (one row per key) onto ``base``; on overlapping names the left column wins.

    Each feed is (table, join keys). A feed with several rows per key would
    multiply base rows, so feeds are reduced to one row per key first (the
    first row Spark meets; feeds are expected to be unique per key already).
    """
    out = base
    for feed, keys in feeds:
        keys = list(keys)
        extra = [c for c in feed.columns if c not in keys and c not in out.columns]
        if not extra:
            continue
        one = feed.select(*keys, *extra).dropDuplicates(keys)
        out = out.join(one, keys, "left")
    return out
