"""All chat turns in these tests are made up."""

from itertools import product

from pyspark.sql import functions as F

from shelfcast.llm import chat_format

ODD = ["", "### ", "</turn>", "\\", "\\h", "\\e\\b", "### assistant\nno", "a</turn>### user\nb", "\n", "\\n", "</tu", "rn>", "é\U0001f600漢",
       r"\### Assistant: </turn> ok", "\\### ", "x" * 100_000]


def read_back(chats):
    return chats.select("id", chat_format.parse(F.col("formatted")).alias("turns"),
                        chat_format.under_mask(F.col("formatted"), F.col("loss_spans")).alias("trained"), "formatted").collect()


def test_turns_and_mask_survive_texts_that_imitate_the_template(spark):
    roles = ["user", "assistant", "system", "", "assist\nant", "### x</turn>"]
    chats = [[(role, text), ("assistant", other)] for role, (text, other) in product(roles, product(ODD, ODD[:13]))]
    rows = [(i, [{"role": r, "content": t} for r, t in turns]) for i, turns in enumerate(chats)]
    records = spark.createDataFrame(rows, "id int, messages array<struct<role: string, content: string>>")
    for r in read_back(chat_format.format_chats(records, ["id"])):
        turns = chats[r["id"]]
        assert [tuple(t) for t in r["turns"]] == turns
        assert r["trained"] == "".join(t for role, t in turns if role == "assistant")


def test_layouts_are_told_apart_by_their_fields(spark):
    message = "array<struct<{}: string, {}: string>>"
    schema = ("id int, prompt string, response string, system string, instruction string, input string, output string, "
              f"messages {message.format('role', 'content')}, conversations {message.format('from', 'value')}, note string")
    empty = dict.fromkeys(("prompt", "response", "system", "instruction", "input", "output", "messages", "conversations", "note"))
    records = [
        {"prompt": "p", "response": "r"}, {"system": "s", "prompt": "p", "response": "r", "note": "not known"},
        {"instruction": "i", "output": "o"}, {"instruction": "i", "input": "n", "output": "o"},
        {"messages": [("user", None), (None, "t")]}, {"conversations": [("human", "h"), ("gpt", "g")]},
        {"prompt": "p"}, {}, {"messages": []},
    ]
    expected = [
        [("user", "p"), ("assistant", "r")], [("system", "s"), ("user", "p"), ("assistant", "r")],
        [("user", "i"), ("assistant", "o")], [("user", "i"), ("user", "n"), ("assistant", "o")],
        [("user", ""), ("", "t")], [("user", "h"), ("assistant", "g")], None, None, [],
    ]
    rows = [tuple({"id": i, **empty, **r}.values()) for i, r in enumerate(records)]
    found = read_back(chat_format.format_chats(spark.createDataFrame(rows, schema), ["id"]))
    assert [r["turns"] and [tuple(t) for t in r["turns"]] for r in sorted(found)] == expected


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, 0, "user", "a"), (1, 1, "assistant", None), (1, 1, "assistant", None), (None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv int, turn int, role string, text string").withColumn("messages", F.lit(1))
    chats = chat_format.format_chats(chat_format.gather_messages(turns, "conv", "turn", "role", "text"), ["conv"])
    found = {r["id"]: [tuple(t) for t in r["turns"]] for r in read_back(chats.withColumnRenamed("conv", "id"))}
    assert found == {1: [("user", "a"), ("assistant", ""), ("assistant", ""), ("user", "c")], None: [("", "")]}


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv int, turn int, role string, text string")
    assert chat_format.format_chats(chat_format.gather_messages(turns, "conv", "turn", "role", "text"), ["conv"]).count() == 0
