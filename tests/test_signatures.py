"""MinHash signatures are wide, so they must be computed in their final partition."""

import re

from corate.functions.minhash import PRIME, MinHashScheme
from corate.operators import signatures
from corate.operators.profiles import DistinctProfiles
from tests.support import make_rating_matrix, collect_sorted_rows


def test_signatures_are_neither_broadcast_nor_shuffled(spark, monkeypatch, capsys):
    session = spark.newSession()
    scheme = MinHashScheme()
    session.conf.set("spark.corate.hotKeyRows", "20")
    users_by_item = {1: range(100), 2: [-7, 2**62, PRIME], 3: [5], 4: [5]}
    matrix = make_rating_matrix(
        session,
        [(user, item, 1.0) for item in users_by_item for user in users_by_item[item]],
    )
    monkeypatch.setattr(signatures, "materialize", lambda df: df)
    signatures_df = signatures.compute_profile_signatures(
        DistinctProfiles(matrix), scheme
    )
    signatures_df.explain("formatted")
    exchange_inputs = re.findall(r"Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "signature" in columns for columns in exchange_inputs
    )

    def build_expected_row(item, copies):
        coefficients = map(scheme.coefficients, range(scheme.length))
        min_hashes = [
            min((a * user + b) % PRIME for user in users_by_item[item])
            for a, b in coefficients
        ]
        return item, len(users_by_item[item]), min_hashes, copies

    assert matrix.hot("item") == [1] and collect_sorted_rows(signatures_df) == [
        build_expected_row(1, 1),
        build_expected_row(2, 1),
        build_expected_row(4, 2),
    ]
