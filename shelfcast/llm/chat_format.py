"""Chat records of different layouts as one list of turns, and as training text with a loss mask.

Records reach a corpus in several shapes: a prompt with its response, an
instruction with input and output, or a list of messages under various names.
The set of field paths that hold a value is a record's fingerprint; it selects
the mapping that turns the record into (role, text) turns. A template then
writes the turns as one string. Everything is built-in Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

#: layouts by the field paths they fill: (role, path) for single fields, or (list path, role field, text field)
LAYOUTS = (
    (("prompt", "response"), (("user", "prompt"), ("assistant", "response"))),
    (("system", "prompt", "response"), (("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    (("instruction", "output"), (("user", "instruction"), ("assistant", "output"))),
    (("instruction", "input", "output"), (("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    (("messages[].role", "messages[].content"), ("messages", "role", "content")),
    (("conversations[].from", "conversations[].value"), ("conversations", "from", "value")),
)
#: other names for the roles that the template knows
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

TURN_START, TURN_END = "### ", "</turn>"
#: what control strings become inside a text; the backslash itself comes first, so no text can imitate a code
ESCAPES = (("\\", "\\b"), (TURN_START, "\\h"), (TURN_END, "\\e"))
TRAINED_ROLE = "assistant"
TURN_TYPE = "struct<role: string, text: string>"


def field_paths(schema: DataType, prefix: str = "") -> list[str]:
    """Paths of all leaf fields, ``[]`` marking a list."""
    if isinstance(schema, ArrayType):
        return field_paths(schema.elementType, prefix + "[]")
    if isinstance(schema, StructType):
        dot = "." if prefix else ""
        return [p for f in schema.fields for p in field_paths(f.dataType, f"{prefix}{dot}{f.name}")]
    return [prefix]


def fingerprint(paths: list[Column]) -> Column:
    """One hash for a set of field paths, given as strings or nulls, in any order."""
    return F.xxhash64(F.concat_ws("\n", F.array_sort(F.array_distinct(F.array_compact(F.array(*paths))))))


def record_fingerprint(df: DataFrame, layouts=LAYOUTS) -> Column:
    """The fingerprint of the fields that hold a value in each row; fields that no layout knows are left out."""
    known = {path for paths, _ in layouts for path in paths}

    def filled(path: str) -> Column:
        # a list counts as filled with all of its elements' fields
        return F.when(F.col(f"`{path.partition('[]')[0]}`").isNotNull(), F.lit(path))

    return fingerprint([filled(p) for p in field_paths(df.schema) if p in known] or [F.lit(None).cast("string")])


def to_turns(df: DataFrame, layouts=LAYOUTS) -> Column:
    """Each record's turns in order, as an array of (role, text).

    A null text is an empty one and a null role an empty role. A record whose
    filled fields match no layout has null turns, so it can be found and mapped.
    """
    present, own = set(field_paths(df.schema)), record_fingerprint(df, layouts)
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])

    def turn(role: Column, text: Column) -> Column:
        role = F.coalesce(role, F.lit(""))
        return F.struct(F.coalesce(names[role], role).alias("role"), F.coalesce(text, F.lit("")).alias("text"))

    def listed(role: str, text: str):
        return lambda message: turn(message[role], message[text])

    turns = F.lit(None).cast(f"array<{TURN_TYPE}>")
    for paths, mapping in layouts:
        if not set(paths) <= present:
            continue
        if isinstance(mapping[0], str):
            mapped = F.transform(F.col(mapping[0]), listed(*mapping[1:]))
        else:
            mapped = F.array(*[turn(F.lit(role), F.col(path)) for role, path in mapping])
        turns = F.when(own == fingerprint([F.lit(p) for p in paths]), mapped).otherwise(turns)
    return turns


def gather_messages(rows: DataFrame, conversation: str, order: str, role: str, text: str) -> DataFrame:
    """Rows of one turn each as one record a conversation, with a ``messages`` list in turn order.

    Turns with the same number follow each other by role and text; repeated rows
    stay. Rows with a null conversation form one record.
    """
    packed = F.array_sort(F.collect_list(F.struct(F.col(order).alias("at"), F.col(role).alias("role"), F.col(text).alias("content"))))
    return rows.groupBy(conversation).agg(
        F.transform(packed, lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content"))).alias("messages"))


def escape(text: Column) -> Column:
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), ESCAPES, text)


def unescape(text: Column) -> Column:
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[1]), F.lit(pair[0])), reversed(ESCAPES), text)


def render(turns: Column) -> Column:
    """The turns as one string: for each the start mark, role, line end, text and end mark.

    Control strings inside roles and texts are written as codes, so the marks in
    the output are those of the template and :func:`parse` gets everything back.
    """
    def one(turn: Column) -> Column:
        role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit("\\n"))
        return F.concat(F.lit(TURN_START), role, F.lit("\n"), escape(turn["text"]), F.lit(TURN_END))

    return F.array_join(F.transform(turns, one), "")


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation."""
    def one(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring(piece, F.length(role) + F.lit(2), F.length(piece))
        role = F.substring(role, F.lit(len(TURN_START) + 1), F.length(role))
        return F.struct(unescape(F.replace(role, F.lit("\\n"), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    pieces = F.split(formatted, TURN_END)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - F.lit(1)), one)


def loss_spans(formatted: Column) -> Column:
    """Where training loss counts: (start, length) in characters of each assistant text in the formatted string."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        head = F.length(F.substring_index(piece, "\n", 1)) + F.lit(1)
        trained = F.startswith(piece, F.lit(f"{TURN_START}{TRAINED_ROLE}\n"))
        span = F.struct((state["at"] + head).alias("start"), (F.length(piece) - head).alias("length"))
        return F.struct((state["at"] + F.length(piece) + F.lit(len(TURN_END))).alias("at"),
                        F.when(trained, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(F.split(formatted, TURN_END), start, step, lambda state: state["spans"])


def format_chats(records: DataFrame, keep: list[str], layouts=LAYOUTS) -> DataFrame:
    """Records of any known layout as the ``keep`` columns, ``formatted`` and ``loss_spans``.

    A record without turns gives an empty string; one of unknown layout gives nulls.
    """
    turns = records.select(*keep, to_turns(records, layouts).alias("_turns"))
    formatted = turns.select(*keep, render(F.col("_turns")).alias("formatted"))
    return formatted.withColumn("loss_spans", loss_spans(F.col("formatted")))


def under_mask(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, codes turned back."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + F.lit(1), s["length"]))), "")
