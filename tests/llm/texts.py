"""Small document tables that the tests make up, odd rows included."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentences(seed: int, n_words: int, vocabulary: int = 400) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n_words))


def documents(spark: SparkSession, texts: dict[int | None, str | None] | list[tuple[int | None, str | None]]) -> DataFrame:
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    return spark.createDataFrame(
        [(i, t, "en", None if k % 5 == 4 else f"s{k % 3}", None if t is None else len(t)) for k, (i, t) in enumerate(rows)], SCHEMA)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null, empty, blank, one-word and very long texts, repeated rows and ids, null ids, characters of all widths."""
    long = sentences(1, 30_000)
    shared = sentences(2, 60)
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, long), (6, long[1000:9000]), (7, shared), (7, shared),
        (7, sentences(3, 40)), (8, f"before {shared} after"), (9, shared.upper()), (None, shared), (None, None),
        (10, "naïve über 漢字 \U0001f600 é x \x00 zero"), (11, " ".join(["same"] * 90)), (-3, f"{shared} {shared}"),
    ]
