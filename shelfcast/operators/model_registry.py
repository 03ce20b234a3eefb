"""Choosing among training runs and reading a model's weights.

Runs are rows (one per trained model) whose name carries the run date and
the validation metric, the way checkpoint files are named:
``2024-03-31_top_seller_reg0.01_val_loss=_0.251``. Both jobs are small
aggregations over such tables, grouped per segment or model.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def parse_run_name(name: str = "run_name", metric: str = "val_loss"):
    """(date, metric value) columns parsed from a run name; null where the name does not carry them."""
    n = F.col(name)
    day = F.try_to_date(F.regexp_extract(n, r"^(\d{4}-\d{2}-\d{2})_", 1), "yyyy-MM-dd")
    value = F.regexp_extract(n, rf"_{metric}=_([-+0-9.eE]+?)(\.ckpt)?$", 1)
    return day.alias("name_date"), F.when(value != "", value).cast("double").alias("metric_value")


def select_best_model(runs: DataFrame, date: dt.date | None = None, by: Sequence[str] = ("segment",),
                      name: str = "run_name", metric: str = "val_loss") -> DataFrame:
    """Per group, the run of ``date`` with the lowest metric (ties: the first name).

    Runs whose name lacks a date or metric are ignored. A group with a single
    run keeps it whatever its date.
    """
    by = list(by)
    parsed = runs.select("*", *parse_run_name(name, metric)).where(
        F.col("name_date").isNotNull() & F.col("metric_value").isNotNull())
    n_runs = F.count("*").over(Window.partitionBy(*by))
    parsed = parsed.select("*", n_runs.alias("_n"))
    if date is not None:
        parsed = parsed.where((F.col("name_date") == F.lit(date)) | (F.col("_n") == 1))
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.col("metric_value").asc(), F.col(name).asc()))
    return parsed.select("*", rank.alias("_r")).where(F.col("_r") == 1).drop("_r", "_n")


def normalize_importance(weights: DataFrame, by: Sequence[str] = ("model_type", "model_date", "kind"),
                         value: str = "weight") -> DataFrame:
    """Each weight as a percentage of its group's total (null where the total is 0)."""
    total = F.sum(F.col(value)).over(Window.partitionBy(*by))
    return weights.select("*", (100.0 * F.try_divide(F.col(value), total)).alias("percent"))
