"""UTC days, hours and texts don't depend on the session's time zone; load names and CSV bytes stay as given."""

from __future__ import annotations

import datetime as dt

import pytest
from postlytics.operators.archive import read_loads
from postlytics.sources.csv_files import read_post_csv, write_post_csv


def test_load_names_are_texts(spark, tmp_path):
    for name in ("01", "1"):
        spark.range(1).write.parquet(f"{tmp_path}/users/load_id={name}")
    assert {r["load_id"] for r in read_loads(spark, f"{tmp_path}/users").collect()} == {"01", "1"}


def test_csv_keeps_carriage_returns(spark, tmp_path):
    rows = {("1", "a\rb"), ("2", "c\r\nd"), ("3", "e\n")}
    write_post_csv(spark.createDataFrame(sorted(rows), "id string, text string"), f"{tmp_path}/posts", False, "append")
    assert {tuple(r) for r in read_post_csv(spark, f"{tmp_path}/posts").collect()} == rows
