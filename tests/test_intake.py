"""Landed data: report files of several layouts, rules for raw rows, nested feeds; all content is made up."""

import pytest

from shelfcast.operators.cleaning import clean_by_rules
from shelfcast.plans import intake
from shelfcast.sources.sinks import SnapshotTable
from tests.compare import assert_same_bag

CASES = [
    (intake.rule_based_cleaning, intake.RULE_BASED_CLEANING_SQL),
    (intake.flatten_listing_feeds, intake.FLATTEN_LISTING_FEEDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, odd_dir, duck_odd, tmp_path, job, sql):
    assert_same_bag(job(spark, sf_dir), duck, sql, str(tmp_path / "plain"))
    assert_same_bag(job(spark, odd_dir), duck_odd, sql, str(tmp_path / "odd"))


def test_files_of_several_layouts(spark, tmp_path):
    files = {
        "r_1.csv": ',name,day,n,x\n1,"a ""b"",\nc",2024-01-01,5,1.5\n2,,2024-01-02,,\n3,short\n4,d,2024-01-02,many,1\n',
        "r_2.csv": "n,note,name\n7,new,ü\n8,,e,too,long\n",
        "r_3.csv": "name,n\n",
        "old_r_1.csv": "name,n\nz,1\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    out = str(tmp_path / "out")
    found = intake.report_intake(spark, str(tmp_path), "r_", {"name": "string", "day": "date", "n": "bigint", "x": "double"}, out)
    rows = sorted(((r["file"], r["name"], str(r["day"]), r["n"], r["x"], r["rejected"]) for r in found.collect()), key=repr)
    assert rows == [("r_1.csv", 'a "b",\nc', "2024-01-01", 5, 1.5, 2), ("r_1.csv", None, "2024-01-02", None, None, 2),
                    ("r_2.csv", "ü", "None", 7, None, 1)]
    broken = sorted(tuple(r) for r in SnapshotTable(spark, f"{out}/quarantine").read().collect())
    assert broken == [("r_1.csv", "3,short"), ("r_1.csv", "4,d,2024-01-02,many,1"), ("r_2.csv", "8,,e,too,long")]


def rows_for_rules(spark):
    return spark.createDataFrame([(" None ", "1.5", "7", "x"), ("b", "1.5.5", None, "y"), ("c", None, "", None)], "a string, b string, c string, d string")


@pytest.mark.parametrize("rules,expected", [
    ([("a", "missing", "None")], [(None, "1.5", "7", "x", []), ("b", "1.5.5", None, "y", []), ("c", None, "", None, [])]),
    ([("b", "type", "double"), ("c", "type", "bigint")],
     [(" None ", 1.5, 7, "x", []), ("b", None, None, "y", ["b"]), ("c", None, None, None, ["c"])]),
    ([("c", "fill_from", "b"), ("c", "keep", "")], [("7", []), ("1.5.5", []), ("", [])]),
    ([("d", "drop", "x"), ("d", "default", ""), ("d", "keep", "")], [("y", []), ("", [])]),
    ([("b", "type", "double"), ("*", "default", ""), ("b", "keep", ""), ("c", "keep", "")], [(1.5, "7", []), (0.0, "", ["b"]), (0.0, "", [])]),
    ([("d", "flag", "x>is_x"), ("d", "flag", "*>rest"), ("is_x", "keep", ""), ("rest", "keep", "")], [(1, 0, []), (0, 1, []), (0, 1, [])]),
])
def test_each_rule(spark, rules, expected):
    assert [tuple(r) for r in clean_by_rules(rows_for_rules(spark), rules).collect()] == expected


def test_a_required_column_and_rules_of_a_file(spark, sf_dir, tmp_path):
    with pytest.raises(Exception, match="d is null"):
        clean_by_rules(rows_for_rules(spark), [("d", "required", "")]).collect()
    with pytest.raises(ValueError, match="unknown rule"):
        clean_by_rules(rows_for_rules(spark), [("d", "guess", "")])
    path = tmp_path / "rules.csv"
    path.write_text("step,column,rule,value\n2,lineitem_asin,keep,\n1,order_order_status,drop,Shipped\n")
    found = intake.rule_based_cleaning(spark, sf_dir, rules=str(path), out=str(tmp_path / "out"))
    raw = spark.read.parquet(f"{sf_dir}/marketplace_lines.parquet")
    assert found.columns == ["lineitem_asin", "failed"]
    assert found.count() == raw.where("not (order_order_status <=> 'Shipped')").count()


def test_failures_are_counted_per_column(spark, sf_dir, tmp_path):
    cleaned = intake.rule_based_cleaning(spark, sf_dir, out=str(tmp_path))
    counts = {r["column"]: r["failed"] for r in SnapshotTable(spark, f"{tmp_path}/failures").read().collect()}
    assert counts == {"lineitem_item_price_amount": cleaned.where("size(failed) > 0").count()} and min(counts.values()) > 0
