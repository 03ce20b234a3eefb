"""Operators that return whole rows give every column back, whatever its name; the credential is made up."""

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import decontaminate, secret_scan, simhash
from tests.llm.texts import documents, sentences

NAMES = ["_found", "_again", "found", "key", "doc", "again", "meta.url", "a`b"[:1], "n_hit", "secrets"]


@pytest.fixture
def wide(spark):
    docs = documents(spark, [(1, sentences(1, 40)), (2, sentences(1, 40)), (None, "token=" + "pQ7rT2" * 4), (4, sentences(4, 30)), (None, None)])
    return docs.select("*", *[F.concat(F.lit(name), F.col("n_chars").cast("string")).alias(name) for name in NAMES])


def returned(rows):
    rows = rows.collect()
    assert all(row[name] == (None if row["n_chars"] is None else f"{name}{row['n_chars']}") for row in rows for name in NAMES)
    return sorted((str(row["doc_id"]) for row in rows))


def test_names_that_clash(spark, wide):
    items = spark.createDataFrame([(1, sentences(4, 12))], "item_id bigint, text string")
    clean = decontaminate.drop_contaminated(wide, items, 10)
    single = simhash.drop_near_duplicates(wide, shingle=4, radius=4)
    masked = secret_scan.mask_secrets(wide, "doc_id", "source")
    assert clean.columns == single.columns == masked.columns == wide.columns
    assert returned(clean) == ["1", "2", "None", "None"]
    assert returned(single) == ["1", "4", "None", "None"]
    assert returned(masked) == ["1", "2", "4", "None", "None"]
