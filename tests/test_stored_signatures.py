"""Test that signatures are shuffled in compact form, as the few users that produce their minimum hashes."""

import re

from pyspark.sql import DataFrameWriter
from corate.functions.minhash import PRIME
from corate.operators.signatures import compute_item_signatures
from corate.stores.signatures import SignatureIndex
from tests.support import make_df, make_rating_matrix, collect_sorted_rows

CELLS = [
    (user, item, 1.0) for item, size in ((1, 500), (2, 450)) for user in range(size)
]
CELLS += [(user, 3, 1.0) for user in (-1, PRIME, 2**62)]


def test_refresh_preserves_unchanged_signatures_without_shuffling_them(
    spark, tmp_path, monkeypatch, capsys
):
    session = spark.newSession()
    original_write = DataFrameWriter.parquet
    session.conf.set("spark.sql.shuffle.partitions", "1")
    index = SignatureIndex.build(
        session, str(tmp_path / "index"), make_rating_matrix(session, CELLS)
    )

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    updated_matrix = make_rating_matrix(session, CELLS[:-1])
    index.refresh(updated_matrix.cells, make_df(session, [(3,)], "item_id bigint"))
    exchange_inputs = " ".join(
        re.findall(r"Exchange\nInput .*", capsys.readouterr().out)
    )
    assert "holders#" in exchange_inputs and not re.search(
        r"\b(stored|signature)#", exchange_inputs
    )
    assert collect_sorted_rows(index.read()) == collect_sorted_rows(
        compute_item_signatures(updated_matrix)
    )
