"""Identity and segmentation jobs against their reference SQL, on the sample and the odd tables."""

import pytest

from shelfcast.plans import modelling
from tests.compare import assert_same_rows


def test_profile_columns_match_sql(spark, sf_dir, duck):
    """Counts and shares against SQL; the type is Spark's own name for the stored column type."""
    df = modelling.profile_columns(spark, sf_dir)
    cols = ["column", "rows", "nulls", "null_pct", "zeros", "zero_pct"]
    assert_same_rows(df, duck, modelling.PROFILE_COLUMNS_SQL, ["column"], columns=cols)
    stored = spark.read.parquet(f"{sf_dir}/order_lines.parquet").schema
    types = {r["column"]: r["type"] for r in df.select("column", "type").collect()}
    assert types == {f.name: f.dataType.simpleString() for f in stored.fields}


def test_profile_columns_on_odd_rows(spark, odd_dir, duck_odd):
    df = modelling.profile_columns(spark, odd_dir)
    cols = ["column", "rows", "nulls", "null_pct", "zeros", "zero_pct"]
    assert_same_rows(df, duck_odd, modelling.PROFILE_COLUMNS_SQL, ["column"], columns=cols)


def test_segment_snapshots_read_back_match_sql(spark, sf_dir, duck, tmp_path):
    """The rows written per run date and segment, read back from the snapshot table, against SQL."""
    written = modelling.segment_snapshots(spark, sf_dir, out=str(tmp_path / "snapshots"))
    assert_same_rows(written, duck, modelling.SEGMENT_SNAPSHOTS_SQL, ["form", "variant_id", "day"])
