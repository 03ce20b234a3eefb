"""Find credentials in texts and judge them by who holds them.

Patterns alone cannot tell a live credential from one that every tutorial
copies. Each candidate's digest is therefore counted over the whole corpus by
distinct repositories and owners: held by one or two owners it looks live, held
by more, or copied into very many repositories, it is an example. Strings that merely look random are reported only
when that count speaks for them; matches of the strict patterns always are.
Secrets themselves never leave the scan, only positions and digests do.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from hashlib import blake2b
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.skew import deal_anew, whole_rows

#: kinds in the order in which spans with one start are listed
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
RANDOM = re.compile(r"[A-Za-z0-9+/_-]{20,}")
#: more owners than this make a candidate a copied example
LIVE_OWNERS = 2
#: and so do more repositories than this, whoever owns them
LIVE_REPOSITORIES = 100

_FOUND = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("digest", pa.int64())]))


def _digest(secret: str) -> int:
    return int.from_bytes(blake2b(secret.encode(), digest_size=8).digest(), "little", signed=True)


def find_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, digest) of each candidate, in characters; matches of one kind never overlap."""
    found = [(m.start(), 0, m.end(), _digest(m[1])) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(m.start(), 1, m.end(), _digest(m[0])) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end(), _digest(m[0])) for m in HEX.finditer(text)]
    # how far strict matches reach that start before a place: one look tells whether any of them overlaps
    strict = sorted(found)
    starts, reach = [span[0] for span in strict], list(accumulate((span[2] for span in strict), max))
    for m in RANDOM.finditer(text):
        mixed = re.search("[0-9]", m[0]) and re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0])
        before = bisect_left(starts, m.end())
        if mixed and not (before and reach[before - 1] > m.start()):
            found.append((m.start(), 3, m.end(), _digest(m[0])))
    return sorted(found)


def _find(texts: pa.Array) -> pa.Array:
    names = ("start", "kind", "end", "digest")
    return pa.array([[dict(zip(names, span)) for span in find_spans(t.as_py() or "")] for t in texts], _FOUND)


def candidates(text: Column | str) -> Column:
    """Candidate spans of each text; none for a null or empty one."""
    return F.arrow_udf(_find, "array<struct<start: int, kind: int, end: int, digest: bigint>>")(text)


def judge(rows: DataFrame, repository: Column, owner: Column, found: str = "found") -> DataFrame:
    """Replace the candidates in ``found`` by ``secrets``: spans with their kind and what ownership says of them.

    ``secrets`` holds (start, kind, end, repositories, owners, live) by start and
    kind. Each row is judged for itself, repeated ones too; null repositories and
    owners count as one of their own. The counts need all rows, and candidates
    are few, so only they are shuffled: one row per candidate and task for the
    counts, and a join that may split a candidate held by many rows.
    """
    rows = rows.withColumns({"_row": F.monotonically_increasing_id(), "_repository": F.xxhash64(repository),
                             "_owner": F.xxhash64(owner)}).checkpoint()
    spans = rows.select("_row", "_repository", "_owner", F.inline(found))
    held = spans.groupBy("digest").agg(F.countDistinct("_repository").cast("int").alias("repositories"),
                                       F.countDistinct("_owner").cast("int").alias("owners"))
    live = (F.col("owners") <= LIVE_OWNERS) & (F.col("repositories") <= LIVE_REPOSITORIES)
    span = F.struct("start", "kind", "end", "repositories", "owners", live.alias("live"))
    secrets = (spans.join(deal_anew(held, "digest"), "digest").where((F.col("kind") < KINDS.index("random")) | live)
               .groupBy("_row").agg(F.array_sort(F.collect_list(span)).alias("_secrets")))
    none = F.array().cast(secrets.schema["_secrets"].dataType)
    return (rows.join(secrets, "_row", "left").withColumn("secrets", F.coalesce("_secrets", none))
            .drop("_row", "_repository", "_owner", "_secrets", found))


def span_list(secrets: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(
        secrets, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _mask(texts: pa.Array, secrets: pa.Array) -> pa.Array:
    out = []
    for text, spans in zip(texts.to_pylist(), secrets.to_pylist()):
        parts, done = [], 0
        for span in spans or []:
            if span["start"] >= done:
                parts += [text[done:span["start"]], "[secret]"]
            done = max(done, span["end"])
        out.append("".join([*parts, text[done:]]) if parts else text)
    return pa.array(out, pa.string())


def mask(text: Column | str, secrets: Column | str) -> Column:
    """The text with every secret, or run of overlapping ones, replaced by ``[secret]``."""
    return F.arrow_udf(_mask, "string")(text, secrets)


def mask_secrets(docs: DataFrame, repository: str, owner: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the secrets in its texts masked; texts without candidates, and nulls, pass as they are."""
    found = whole_rows(docs, candidates(f"`{text_col}`").alias("found"))
    hit = judge(found.where(F.size("found") > 0), F.col("doc")[repository], F.col("doc")[owner])
    masked = hit.select(F.col("doc").withField(f"`{text_col}`", mask(F.col("doc")[text_col], F.col("secrets"))).alias("doc"))
    return found.where(F.size("found") == 0).select("doc.*").union(masked.select("doc.*"))
