import random
import uuid
from collections import Counter

import pytest

from shelfcast.llm.token_totals import TokenTotals
from shelfcast.session import work_dir

CHANGES = "source string, lang string, tokenizer string, change string, n_tokens bigint, old_tokens bigint"


@pytest.fixture
def totals(spark):
    return TokenTotals(spark, work_dir(spark, "totals_test", uuid.uuid4().hex))


def read(totals):
    return {tuple(r[:3]): tuple(r[3:]) for r in totals.read().collect()}


def test_batches_equal_a_recount(spark, totals):
    draw, held, batches = random.Random(2), {}, []
    for _ in range(4):
        changes = []
        for _ in range(150):
            doc = draw.randrange(200)
            key = (f"s{doc % 3}", None if doc % 7 == 0 else "en", "v1")
            new, old = draw.randrange(50), held.get(doc)
            if old is None:
                changes.append((*key, "insert", new, None))
                held[doc] = new
            elif new % 3:
                changes.append((*key, "revise", new, old))
                held[doc] = new
            else:
                changes.append((*key, "delete", None, held.pop(doc)))
        batches.append(changes)
    for number, changes in enumerate(batches):
        assert totals.commit(f"b{number}", spark.createDataFrame(changes, CHANGES))
        assert not totals.commit(f"b{number}", spark.createDataFrame(changes, CHANGES))
    documents, tokens = Counter(), Counter()
    for doc, n in held.items():
        key = (f"s{doc % 3}", None if doc % 7 == 0 else "en", "v1")
        documents[key] += 1
        tokens[key] += n
    assert read(totals) == {key: (n, tokens[key]) for key, n in documents.items()}


def test_a_batch_committed_twice_at_once_counts_once(spark, totals):
    """Two runs pass the check before either has committed."""
    changes = spark.createDataFrame([("s", "en", "v1", "insert", 5, 0)], CHANGES)
    commits = totals._commits
    totals._commits = lambda: spark.createDataFrame([], "batch string, version string")
    assert totals.commit("b", changes) and totals.commit("b", changes)
    totals._commits = commits
    assert read(totals) == {("s", "en", "v1"): (1, 5)}


def test_reading_opens_the_last_totals_only(spark, totals):
    for number in range(4):
        totals.commit(f"b{number}", spark.createDataFrame([("s", "en", "v1", "insert", 5, 0)], CHANGES))
    folders = {path.rsplit("/", 2)[1] for path in totals.read().inputFiles()}
    assert len(folders) == 1 and read(totals) == {("s", "en", "v1"): (4, 20)}


def test_odd_changes_and_no_changes(spark, totals):
    assert read(totals) == {}
    assert totals.commit("none", spark.createDataFrame([], CHANGES)) and read(totals) == {}
    rows = [(None, None, None, "insert", None, None), ("s", "en", "v1", "unknown", 5, 5), ("s", "en", "v1", None, 5, 5),
            ("t", "en", "v1", "insert", 4, 0), ("t", "en", "v1", "delete", 0, 4)]
    totals.commit("odd", spark.createDataFrame(rows, CHANGES))
    assert read(totals) == {(None, None, None): (1, 0)}
