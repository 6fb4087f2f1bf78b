"""Test that a blend's predictors limit the number and size of broadcast tables in memory."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from corate.operators import correlation
from corate.operators.matrix import RatingMatrix


def test_index_columns_are_not_broadcast_when_index_exceeds_threshold(
    spark, monkeypatch, capsys
):
    session = spark.newSession()
    keys_df = session.range(600).selectExpr("id % 60 AS user_id", "id % 97 AS item_id")
    cells_df = keys_df.selectExpr("*", "1D AS rating")
    index = correlation.CorrelationIndex(RatingMatrix(cells_df), "user", min_common=2)
    n_bytes = sum(
        Path(urlparse(file).path).stat().st_size for file in index.entries.inputFiles()
    )
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", str(n_bytes // 2))
    monkeypatch.setattr(correlation, "materialize", lambda df: df)
    _, partners_df = index.partners(
        session.range(3).selectExpr("id", "id AS via", "10L AS size")
    )
    partners_df.explain("formatted")
    assert not re.search(r"BroadcastExchange\nInput .*size_b", capsys.readouterr().out)
