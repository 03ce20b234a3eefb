"""String expressions for identifiers, labels and numbers held as text.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anything that is not a letter or a digit in any script: white space,
# punctuation (including '-' and '_') and symbols.
NON_ALNUM = r"[^\p{L}\p{N}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def before_comma(c: Column | str) -> Column:
    """Text before the first comma (the whole text if there is none)."""
    return F.substring_index(_col(c), ",", 1)


def sku_key(c: Column | str) -> Column:
    """Join key for SKUs across sources.

    Upper case of the text before the first comma with white space and
    punctuation removed; null when nothing is left. ``' tas-01_44 '`` and
    ``'TAS-01-44, TAS-01-44'`` both give ``'TAS0144'``.
    """
    cleaned = F.upper(F.regexp_replace(before_comma(c), NON_ALNUM, ""))
    return F.when(cleaned != F.lit(""), cleaned)


def plain_key(c: Column | str) -> Column:
    """Upper case with white space and punctuation removed (no comma cut); null if empty."""
    cleaned = F.upper(F.regexp_replace(_col(c), NON_ALNUM, ""))
    return F.when(cleaned != F.lit(""), cleaned)


def clean_sku(c: Column | str) -> Column:
    """The trimmed text before the first comma."""
    return F.trim(before_comma(c))


def clean_barcode(c: Column | str) -> Column:
    """Digits of a barcode with a float's '.0' tail dropped; null if empty."""
    digits = F.regexp_replace(F.regexp_replace(F.trim(_col(c)), r"\.0$", ""), r"[^0-9]", "")
    return F.when(digits != F.lit(""), digits)


def last_token(c: Column | str, sep: str = "_") -> Column:
    """The last ``sep``-separated token of a text."""
    return F.substring_index(_col(c), sep, -1)


def clean_identifier(c: Column | str, steps: tuple[str, ...] = ("comma", "punct")) -> Column:
    """Apply identifier cleaning steps in order.

    Steps: ``comma`` (text before the first comma), ``punct`` (drop white space
    and punctuation, keeping letters of every script), ``last_token`` (last
    ``_`` token), ``float_tail`` (drop a '.0' tail), ``upper``, ``lower``, ``trim``.
    """
    out = _col(c)
    for step in steps:
        if step == "comma":
            out = before_comma(out)
        elif step == "punct":
            out = F.regexp_replace(out, NON_ALNUM, "")
        elif step == "last_token":
            out = last_token(out)
        elif step == "float_tail":
            out = F.regexp_replace(out, r"\.0$", "")
        elif step == "upper":
            out = F.upper(out)
        elif step == "lower":
            out = F.lower(out)
        elif step == "trim":
            out = F.trim(out)
        else:
            raise ValueError(f"unknown cleaning step {step!r}")
    return out


def category_name(c: Column | str) -> Column:
    """Trimmed category with its first letter upper-cased and the rest as given; null if empty."""
    t = F.trim(_col(c))
    cap = F.concat(F.upper(F.substring(t, 1, 1)), F.substring(t, 2, 1 << 30))
    return F.when(t != F.lit(""), cap)


def norm_category(c: Column | str) -> Column:
    """Category compared with case and surrounding spaces ignored."""
    return F.lower(F.trim(_col(c)))


def camel_case_label(c: Column | str) -> Column:
    """Lower camel case of a label after removing double quotes and parentheses.

    ``'Paid Search'`` gives ``'paidSearch'``, ``'(Other)'`` gives ``'other'``.
    Words are split on white space; the first is lower-cased, later words get
    an upper first letter and lower rest.
    """
    cleaned = F.trim(F.regexp_replace(_col(c), r'["()]', ""))
    words = F.filter(F.split(cleaned, r"\s+"), lambda w: w != F.lit(""))
    first = F.lower(F.element_at(words, 1))
    rest = F.transform(
        F.slice(words, 2, 1 << 30),
        lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))),
    )
    return F.when(F.size(words) == 0, F.lit("")).otherwise(
        F.concat(first, F.array_join(rest, ""))
    )


def repair_number(c: Column | str) -> Column:
    """Parse a number written as text, repairing common export faults.

    The trimmed text parsed as a decimal; else a decimal written twice
    (``'4.994.99'``) gives one copy; else the mean of all decimals in the text
    (``'1.5 2.5'`` gives 2.0; whole numbers beside them do not count); else null
    (``'x'``, ``'12 EUR'``, ``''``, ``'None'``).
    """
    t = F.trim(_col(c))
    plain = F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), t.try_cast("double"))
    twice = F.regexp_extract(t, r"^(\d+\.\d+)\1$", 1)
    found = F.regexp_extract_all(t, F.lit(r"\d+\.\d+"), 0)
    nums = F.transform(found, lambda x: x.try_cast("double"))
    mean_found = F.when(
        F.size(found) > 0,
        F.aggregate(nums, F.lit(0.0), lambda acc, x: acc + x) / F.size(found),
    )
    return F.coalesce(plain, F.when(twice != F.lit(""), twice.try_cast("double")), mean_found)
