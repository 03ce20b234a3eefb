import os
import random

import numpy as np
import pytest
import tiktoken

from shelfcast.llm import byte_bpe
from tests.llm.texts import documents, odd_texts


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def strange_texts():
    draw = random.Random(8)
    alphabets = ["abc XYZ'ts", "éßĲ \t\n", "абв 12²٣", "漢字あ가 ", "\U0001f600\U0001f468‍́ ", "\x00\x1c\x1f\x85\xa0 　 a.,"]
    texts = ["".join(draw.choice(draw.choice(alphabets[i % 6:i % 6 + 2] or alphabets)) for _ in range(draw.randrange(80)))
             for i in range(400)]
    return [*texts, "<|endoftext|> I'm we'LL  two   spaces  ", " " * 5000, "a" * 3000, "é" * 1000]


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks, library):
    rows = odd_texts() + [(100 + i, t) for i, t in enumerate(strange_texts())]
    model = byte_bpe.merge_model(ranks)
    coded = documents(spark, rows).select("text", byte_bpe.encode("text", model).alias("c")).select("text", "c.*").withColumn(
        "back", byte_bpe.decode("ids", model))
    for r in coded.collect():
        text = r["text"] or ""
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids == library.encode_ordinary(text)
        assert bytes(r["back"]) == text.encode()
        # each token's characters are those whose bytes it holds
        at, holder = 0, [i for i, c in enumerate(text) for _ in c.encode()]
        spans = np.frombuffer(r["spans"], "<u4").reshape(-1, 2).tolist()
        for token, (start, end) in zip(ids, spans, strict=True):
            width = len(library.decode_single_token_bytes(token))
            assert (start, end) == (holder[at], holder[at + width - 1] + 1)
            at += width


def test_parts_of_a_character_decode_to_their_bytes(spark, ranks, library):
    ids = library.encode_ordinary("\U0001f9ff")
    assert len(ids) > 1  # one character over several tokens
    table = spark.createDataFrame([(np.array(ids[:1], "<u4").tobytes(),), (None,)], "ids binary")
    first, none = table.select(byte_bpe.decode("ids", byte_bpe.merge_model(ranks)).alias("b")).collect()
    assert bytes(first["b"]) == library.decode_single_token_bytes(ids[0]) and none["b"] is None


def test_empty_table(spark, ranks):
    assert documents(spark, []).select(byte_bpe.encode("text", byte_bpe.merge_model(ranks))).count() == 0
