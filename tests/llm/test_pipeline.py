"""The corpus pipeline over a small data folder that the test writes; the credential in it is made up."""

import os

import numpy as np
import pytest

import corpus_pipeline
from shelfcast.llm import byte_bpe, jobs
from tests.llm.test_quality import made_up
from tests.llm.texts import documents, odd_texts, sentences

SECRET = "token=" + "pQ7rT2" * 4


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    root = str(tmp_path_factory.mktemp("corpus"))
    labelled = [(1000 + i, *made_up(i)) for i in range(600)]
    rows = [(i, t) for i, t, _ in labelled]
    rows += [(1, sentences(1, 60)), (2, sentences(1, 60)), (3, f"{sentences(2, 30)} {sentences(3, 15)}"), (4, f"{sentences(4, 40)} {SECRET}")]
    documents(spark, rows).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, y, 0) for i, _, y in labelled], "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, sentences(3, 15))], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_decisions_of_all_stages_take_effect(spark, folder):
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert 1 in found and 2 not in found  # a copy
    assert 3 not in found  # a benchmark passage
    good = [i for i in found if i >= 1000]
    assert len(good) > 250 and np.mean([i % 2 for i in good]) > 0.95  # junk is gone, clean documents stay
    ids = np.frombuffer(found[4]["ids"], "<u4").tolist()
    token = {rank: token for token, rank in byte_bpe.read_ranks(jobs.rank_file()).items()}
    text = b"".join(map(token.get, ids)).decode()
    assert text == f"{sentences(4, 40)} [secret]"
    assert all(r["lossless"] for r in found.values())


def test_each_stage_takes_odd_and_empty_tables(spark, folder):
    for rows in (odd_texts(), []):
        docs = documents(spark, rows)
        for name, stage in corpus_pipeline.STAGES:
            kept = stage(spark, docs, folder)
            assert kept.count() <= len(rows), name
            if name != corpus_pipeline.STAGES[-1][0]:
                assert kept.columns == docs.columns
