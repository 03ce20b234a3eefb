"""Generic cleaning operators: versions, duplicates, rules, missing values, recodes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.ranking import sorted_codes


def _cols(names: Iterable[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def latest_record(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    mode: str = "row",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Collapse replicated versions to one row per key.

    ``order`` lists the sort columns, latest first wins (all compared
    descending, so give a full tie-break). ``row`` mode keeps the top row whole;
    ``coalesce`` mode takes, per column, the first non-null value in that order.

    Implemented as a grouped ``max_by`` rather than a window: the aggregate is
    computed partially on the map side, so only one candidate per key and
    partition is shuffled, whatever the number of versions.
    """
    columns = [c for c in (columns or df.columns) if c not in keys]
    order_key = F.struct(*_cols(order))
    if mode == "row":
        packed = F.max_by(F.struct(*[F.col(c) for c in columns]), order_key).alias("_top")
        return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_top.{c}").alias(c) for c in columns])
    if mode == "coalesce":
        aggs = [
            F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_key)).alias(c) for c in columns
        ]
        return df.groupBy(*keys).agg(*aggs)
    raise ValueError(f"unknown mode {mode!r}")


def dedupe_rows(df: DataFrame, subset: Sequence[str] | None = None,
                order: Sequence[str | Column] | None = None) -> DataFrame:
    """Drop exact duplicate rows, or keep one whole row per ``subset`` key.

    With ``order`` the kept row is the greatest in that order; without it any
    row of the key is kept (use only when such rows are copies).
    """
    if subset is None:
        return df.distinct()
    if order is None:
        return df.dropDuplicates(list(subset))
    return latest_record(df, list(subset), order, mode="row").select(*df.columns)


_OPS = {
    "==": lambda c, v: c == v,
    "!=": lambda c, v: ~c.eqNullSafe(v),
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
}


def filter_by_rules(df: DataFrame, rules: Sequence[tuple[str, str, object]]) -> DataFrame:
    """Keep rows meeting every ``(column, op, value)`` rule; a null passes ``!=``."""
    cond = F.lit(True)
    for col, op, value in rules:
        if op not in _OPS:
            raise ValueError(f"unknown operator {op!r}")
        cond = cond & _OPS[op](F.col(col), F.lit(value))
    return df.filter(cond)


MISSING_TOKENS = ("", "None", "none", "nan", "NaN", "null", "NULL")


def normalize_missing(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS,
                      fill_numeric: float | None = 0.0) -> DataFrame:
    """Turn sentinel text into null; replace NaN and infinities in float columns."""
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        t = field.dataType.typeName()
        if t == "string":
            out.append(F.when(F.trim(c).isin(list(tokens)), None).otherwise(c).alias(field.name))
        elif t in ("double", "float") and fill_numeric is not None:
            bad = F.isnan(c) | (c == float("inf")) | (c == float("-inf"))
            out.append(F.when(bad, F.lit(fill_numeric)).otherwise(c).alias(field.name))
        else:
            out.append(c)
    return df.select(*out)


def namespace_columns(df: DataFrame, prefix: str = "", suffix: str = "",
                      keep: Sequence[str] = ()) -> DataFrame:
    """Prefix/suffix every non-key column, dots to underscores, keys first, rest sorted."""
    rest = sorted(
        ((c, f"{prefix}{c}{suffix}".replace(".", "_")) for c in df.columns if c not in keep),
        key=lambda x: x[1],
    )
    return df.select(*[F.col(f"`{k}`") for k in keep], *[F.col(f"`{c}`").alias(n) for c, n in rest])


# How text must look to be read as a type; other text does not fit, whatever a cast would make of it.
TEXT_FORMS = {
    "double": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$",
    "bigint": r"^[+-]?[0-9]+$",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$",
}
START = "2020-01-01"


def fill_defaults(df: DataFrame, columns: Sequence[str] | None = None, start: str = START) -> DataFrame:
    """What is missing becomes '', 0, false or the collection start, by type; other types stay null."""
    out = {}
    for name, kind in df.dtypes:
        value = {"string": "", "boolean": False, "date": start, "timestamp": start}.get(kind, 0)
        if (columns is None or name in columns) and not kind.startswith(("array", "struct", "map", "binary")):
            out[name] = F.coalesce(F.col(f"`{name}`"), F.lit(value).cast(kind))
    return df.withColumns(out)


def conform_schema(df: DataFrame, spec: dict[str, str], fill: bool = True, failed: str | None = None,
                   forms: dict[str, str] = TEXT_FORMS) -> DataFrame:
    """Cast columns to declared types; what doesn't fit is missing, and missing values take their type's default.

    Text fits if it has its type's form in ``forms``, or can be cast where a type has
    none. ``failed`` names a column that lists, sorted, the columns of each row whose
    value didn't fit, after those it may list already. Columns not in ``spec`` pass.
    """
    kinds, casts, misfits = dict(df.dtypes), {}, []
    for name, kind in spec.items():
        c = F.col(f"`{name}`")
        value = c.try_cast(kind)
        if kinds[name] == "string" and kind in forms:
            value = F.when(c.rlike(forms[kind]), value)
        casts[name] = value
        misfits.append(F.when(c.isNotNull() & value.isNull(), F.lit(name)))
    if failed:
        before = F.col(failed) if failed in df.columns else F.array().cast("array<string>")
        casts[failed] = F.array_sort(F.array_union(before, F.array_compact(F.array(*misfits))))
    out = df.withColumns(casts)
    return fill_defaults(out, list(spec)) if fill else out


def apply_fill_rules(df: DataFrame, rules: Sequence[tuple[str, str, str, object]]) -> DataFrame:
    """Fill rules ``(column, when, action, value)`` applied in order.

    ``when`` is ``null`` or ``zero``; ``action`` is ``skip``, ``fail``,
    ``const`` (use ``value``) or ``column`` (use the column named ``value``).
    """
    for col, when, action, value in rules:
        c = F.col(col)
        hit = c.isNull() if when == "null" else (c == 0)
        if action == "skip":
            continue
        if action == "fail":
            repl = F.raise_error(F.lit(f"fill rule: {col} is {when}"))
        elif action == "const":
            repl = F.lit(value)
        elif action == "column":
            repl = F.col(value)
        else:
            raise ValueError(f"unknown action {action!r}")
        df = df.withColumn(col, F.when(hit, repl).otherwise(c))
    return df


def one_hot(df: DataFrame, col: str, names: dict[str, str], other: str | None = None) -> DataFrame:
    """A 0/1 column for each value in ``names``, under its name, and ``other`` for all other values and null."""
    c = F.col(f"`{col}`")
    flags = {name: c.eqNullSafe(F.lit(value)).cast("int") for value, name in names.items()}
    if other:
        flags[other] = (~F.coalesce(c.isin(list(names)), F.lit(False))).cast("int")
    return df.withColumns(flags)


def clean_by_rules(df: DataFrame, rules: Sequence[tuple[str, str, str]], failed: str = "failed") -> DataFrame:
    """Apply (column, rule, value) rules in order and list the columns whose values didn't fit their type in ``failed``.

    ``missing``: text that equals the value after trimming is missing. ``type``: see
    ``conform_schema``. ``fill_from``: what is missing comes from another column.
    ``required``: the job fails if something is missing. ``drop``: rows with the value
    go. ``default``: see ``fill_defaults``. ``flag``: ``value>column`` gives a 0/1 column, and
    ``*>column`` one for all values without a flag. ``keep``: only such columns stay, in
    their order. Missing values and defaults take the column ``*`` for all.
    """
    df = df.withColumn(failed, F.array().cast("array<string>"))
    kept = [column for column, rule, _ in rules if rule == "keep"]
    for column, rule, value in rules:
        wanted = [c for c in df.columns if c != failed] if column == "*" else [column]
        if rule == "missing":
            text = [c for c, kind in df.dtypes if kind == "string" and c in wanted]
            df = df.withColumns({c: F.when(F.trim(f"`{c}`") != F.lit(value), F.col(f"`{c}`")) for c in text})
        elif rule == "type":
            df = conform_schema(df, {column: value}, fill=False, failed=failed)
        elif rule == "fill_from":
            df = apply_fill_rules(df, [(column, "null", "column", value)])
        elif rule == "required":
            df = apply_fill_rules(df, [(column, "null", "fail", None)])
        elif rule == "drop":
            df = filter_by_rules(df, [(column, "!=", value)])
        elif rule == "default":
            df = fill_defaults(df, wanted)
        elif rule == "flag":
            flags = dict(v.split(">") for c, r, v in rules if (c, r) == (column, "flag"))
            if value.split(">")[1] not in df.columns:  # the first flag brings all of its column
                df = one_hot(df, column, {v: name for v, name in flags.items() if v != "*"}, flags.get("*"))
        elif rule != "keep":
            raise ValueError(f"unknown rule {rule!r}")
    return df.select(*[f"`{c}`" for c in kept or df.columns if c != failed], failed)


def recode_values(c: Column | str, mapping: dict[str, str], default: str | None = None,
                  substring: bool = False) -> Column:
    """Recode a text column by exact lookup (or first substring hit, in order)."""
    col = F.col(c) if isinstance(c, str) else c
    if substring:
        out = F.lit(default)
        for needle, value in reversed(list(mapping.items())):
            out = F.when(col.contains(needle), F.lit(value)).otherwise(out)
        return out
    lookup = F.create_map(*[x for kv in mapping.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return F.coalesce(F.try_element_at(lookup, col), F.lit(default))


def category_codes(df: DataFrame, col: str, start: int = 0) -> DataFrame:
    """Code per distinct non-null value in binary sort order, from ``start``.

    The values are deduplicated first, then numbered in range partitions
    sorted in parallel, so no single task sees every distinct value.
    """
    values = df.select(F.col(col)).where(F.col(col).isNotNull()).distinct()
    return sorted_codes(values, col, start=start, order=F.col(col).cast("binary"))


def downcast_plan(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Narrowest type per numeric column whose limits strictly contain its range.

    One aggregate pass computes each column's minimum, maximum, whether all
    values are integral and whether all survive a float round trip.
    """
    numeric = [
        f.name for f in df.schema.fields
        if f.dataType.typeName() in ("byte", "short", "integer", "long", "float", "double")
        and (columns is None or f.name in columns)
    ]
    aggs = []
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
            F.bool_and(F.coalesce(x == F.floor(x), F.lit(True))).alias(f"{c}__int"),
            F.bool_and(F.coalesce(x.cast("float").cast("double") == x, F.lit(True))).alias(f"{c}__flt"),
        ]
    stats = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__min").alias("min_value"),
            F.col(f"{c}__max").alias("max_value"),
            F.col(f"{c}__int").alias("integral"),
            F.col(f"{c}__flt").alias("float_safe"),
        )
        for c in numeric
    ])
    long = stats.select(F.explode(rows).alias("r")).select("r.*")
    lo, hi = F.col("min_value"), F.col("max_value")

    def inside(a: float, b: float) -> Column:
        return F.coalesce((lo > F.lit(a)) & (hi < F.lit(b)), F.lit(True))

    integral_choice = (
        F.when(inside(-128, 127), "tinyint")
        .when(inside(-32768, 32767), "smallint")
        .when(inside(-2147483648, 2147483647), "int")
        .otherwise("bigint")
    )
    float_max = 3.4028234663852886e38
    float_choice = F.when(F.col("float_safe") & inside(-float_max, float_max), "float").otherwise("double")
    chosen = F.when(F.col("integral"), integral_choice).otherwise(float_choice)
    return long.select("column", "min_value", "max_value", chosen.alias("chosen_type"))


def downcast_numerics(df: DataFrame, plan: DataFrame | None = None) -> DataFrame:
    """Cast numeric columns to the types chosen by :func:`downcast_plan`.

    The plan has one row per column, so collecting it is bounded by the schema.
    """
    plan = plan if plan is not None else downcast_plan(df)
    chosen = {r["column"]: r["chosen_type"] for r in plan.collect()}
    return df.select(*[F.col(c).cast(chosen[c]).alias(c) if c in chosen else F.col(c) for c in df.columns])


def derive_flags(df: DataFrame, rules: Sequence[tuple[str, str, str, object]]) -> DataFrame:
    """Add boolean columns from rules ``(name, column, test, value)``.

    Tests: ``eq`` (null-safe equality, so a null is never equal to a value),
    ``present`` (not null), ``contains`` (substring; null text gives false)
    and ``at_most`` (value at most the bound, or null - e.g. a first order
    when the customer's order count is missing).
    """
    cols = []
    for name, col, test, value in rules:
        c = F.col(col)
        if test == "eq":
            flag = c.eqNullSafe(F.lit(value))
        elif test == "present":
            flag = c.isNotNull()
        elif test == "contains":
            flag = F.coalesce(c.contains(F.lit(value)), F.lit(False))
        elif test == "at_most":
            flag = F.coalesce(c <= F.lit(value), F.lit(True))
        else:
            raise ValueError(f"unknown test {test!r} in rule {name!r}")
        cols.append(flag.alias(name))
    return df.select("*", *cols)


def select_features(df: DataFrame, registry: DataFrame, keys: Sequence[str] = (),
                    name: str = "feature", keep: str = "keep") -> DataFrame:
    """Keep ``keys`` and the columns that a feature registry marks as kept.

    The registry is a small table with one row per feature name (collected:
    its size is the number of columns, not rows). Kept names missing from
    ``df`` are an error, so a renamed feature cannot vanish silently.
    """
    wanted = [r[name] for r in registry.where(F.col(keep)).select(name).collect()]
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        raise ValueError(f"registry keeps columns the table lacks: {missing}")
    keys = [k for k in keys if k not in wanted]
    return df.select(*[F.col(f"`{c}`") for c in keys], *[F.col(f"`{c}`") for c in df.columns if c in wanted])


# Modelling roles: (prefix, type). Static or time-varying, known ahead or not, categorical or real.
FEATURE_ROLES = {
    "static_categorical": ("SC_", "string"),
    "static_real": ("SR_", "double"),
    "known_categorical": ("TVKC_", "string"),
    "known_real": ("TVKR_", "double"),
    "known_index": ("TVKR_", "int"),
    "unknown_categorical": ("TVUC_", "string"),
    "unknown_real": ("TVUR_", "double"),
}


def assign_feature_roles(df: DataFrame, roles: dict[str, str], keys: Sequence[str] = (),
                         default: str = "unknown_real", groups: dict[str, Sequence[str]] | None = None,
                         ) -> DataFrame:
    """Cast every non-key column by its role and name it with the role's prefix.

    ``roles`` maps column names to role names (see :data:`FEATURE_ROLES`);
    other columns take ``default``. Dots in names become underscores. A real
    column holding text that is not a number fails (``cast`` under ANSI
    mode), as a mistyped feature should. ``groups`` bundle several columns
    (e.g. the holiday flags) into one array column that the model treats as a
    single variable; the group takes the role of its first member.
    """
    groups = groups or {}
    grouped = {c for members in groups.values() for c in members}
    unknown = {r for r in [*roles.values(), default] if r not in FEATURE_ROLES}
    if unknown:
        raise ValueError(f"unknown roles: {sorted(unknown)}")
    cols = [F.col(f"`{k}`").alias(k.replace(".", "_")) for k in keys]
    for c in df.columns:
        if c in keys or c in grouped:
            continue
        prefix, dtype = FEATURE_ROLES[roles.get(c, default)]
        cols.append(F.col(f"`{c}`").cast(dtype).alias(prefix + c.replace(".", "_")))
    for gname, members in groups.items():
        prefix, dtype = FEATURE_ROLES[roles.get(members[0], default)]
        cols.append(F.array(*[F.col(f"`{m}`").cast(dtype) for m in members]).alias(prefix + gname))
    return df.select(*cols)


def log_demand(c: Column | str, eps: float = 1e-8) -> Column:
    """``ln(x + eps)``; a result that is not finite (x + eps not above 0) becomes 0."""
    x = F.col(c) if isinstance(c, str) else c
    v = F.log(x + F.lit(eps))
    return F.when(v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")), F.lit(0.0)).otherwise(v)


def aggregate_by_suffix(df: DataFrame, keys: Sequence[str], sums: Sequence[str] = (),
                        means: Sequence[str] = ()) -> DataFrame:
    """Group by ``keys``; sum columns whose name ends with a suffix in ``sums``, average those in ``means``.

    A column matching both lists is averaged. Columns matching neither are
    dropped. A group with no values in a column gives 0. One aggregation,
    computed partially before the shuffle.
    """
    aggs = []
    for c in df.columns:
        if c in keys:
            continue
        if any(c.endswith(s) for s in means):
            aggs.append(F.coalesce(F.avg(F.col(f"`{c}`")), F.lit(0.0)).alias(c))
        elif any(c.endswith(s) for s in sums):
            aggs.append(F.coalesce(F.sum(F.col(f"`{c}`")), F.lit(0)).alias(c))
    return df.groupBy(*keys).agg(*aggs)
