"""Test top-k inner product search against brute-force scoring of all pairs."""

import numpy as np
import pytest

from corate.llm import inner_product, queries_sql
from corate.llm.inner_product import quantize, top_inner_products
from corate.llm.queries import nearest_by_inner_product
from tests.llm.support import documents, run_sql, read_table_rows
from tests.support import assert_same_table, make_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    result = []
    for query_id, query in sorted(queries):
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        result += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked]
    return result


def make_vectors(matrix, floors=None):
    norms = np.linalg.norm(matrix, axis=1)
    return inner_product._VectorBlock(np.arange(len(matrix)), floors, norms, matrix)


def test_query_matches_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.NEAREST_BY_INNER_PRODUCT)
    assert_same_table(nearest_by_inner_product(spark, sample_dir).toArrow(), expected)


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_table_rows(sample_dir, "embeddings", "vec_id", "embedding")
    rows = [
        (n, np.floor(64 * np.array(vector)).astype(int).tolist()) for n, vector in rows
    ]
    expected = brute_force_top_k([row for row in rows if row[0] % 20 == 0], rows, 20)
    assert collect_sorted_rows(nearest_by_inner_product(spark, sample_dir)) == expected


@pytest.mark.parametrize("n_numbers", [2, 16])
def test_multi_round_search_is_exact_with_duplicate_zero_and_negative_vectors(
    strained, n_numbers
):
    rng = np.random.default_rng(n_numbers)
    matrix = np.rint(
        rng.normal(5, 20, (600, n_numbers)) * rng.lognormal(0, 1, (600, 1))
    )
    matrix[::3], matrix[1:20:3], matrix[5] = matrix[0], 0, -np.abs(matrix[0])
    rows = list(enumerate(matrix.astype(int).tolist()))
    queries_df, candidates_df = (
        documents(strained, subset, VECTORS_SCHEMA) for subset in (rows[:90], rows)
    )
    result_df = top_inner_products(
        queries_df, candidates_df, 7, bucket_rows=25, block_rows=20
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(rows[:90], rows, 7)


def test_edge_case_vectors(spark):
    large = 2_000_000_001
    valid_rows = [
        (1, [large, 1]),
        (2, [large]),
        (3, []),
        (4, [-128, 2, 3]),
        (5, [1, 1]),
        (5, [1, 1]),
    ]
    invalid_rows = [(None, [1]), (6, None), (7, [1, None])]
    df = make_df(spark, valid_rows + invalid_rows, VECTORS_SCHEMA).selectExpr(
        "*", "0 AS length", "'x' AS id"
    )
    result_df = top_inner_products(df, df, 10, bucket_rows=2)
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        valid_rows[:-1], valid_rows, 10
    )


def test_supports_large_norm_vectors_when_top_scores_fit_int64(spark):
    rows = [
        (1, [2**62]),
        (2, [1, 1]),
        (3, [0, 2**40 + 1]),
        (4, [-(2**63), 3]),
        (5, [0, -7]),
    ]
    df = make_df(spark, rows, VECTORS_SCHEMA)
    assert collect_sorted_rows(
        top_inner_products(df, df, 2, bucket_rows=2)
    ) == brute_force_top_k(rows, rows, 2)


@pytest.mark.parametrize("component", [2_000_000_001, -128])
def test_raises_when_top_score_overflows_int64(spark, component):
    query_df, candidate_df = (
        make_df(spark, [row], VECTORS_SCHEMA)
        for row in [(1, [component]), (8, [2**62])]
    )
    with pytest.raises(Exception, match="does not fit 64 bits"):
        top_inner_products(query_df, candidate_df, 1).collect()


def test_quantize_raises_when_component_overflows_int64(spark):
    df = make_df(spark, [([1e30],)], "embedding array<float>")
    with pytest.raises(Exception, match="does not fit 64 bits"):
        df.select(quantize("embedding", 64)).collect()


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    rows = [([0.999, -0.001, float("nan"), float("-inf"), None],)]
    df = make_df(spark, rows, "embedding array<float>").select(
        quantize("embedding", 64)
    )
    assert df.first()[0] == [63, -1, None, None, None]


def test_local_threshold_selects_pruning_strategy():
    angles = np.linspace(0, 2 * np.pi, 400, endpoint=False)
    circle = np.column_stack([np.cos(angles), np.sin(angles)])
    bucket = make_vectors(np.vstack([1_000 * circle, 100 * circle]))
    query_matrix = np.array([[10, 0], [7, 7], [10, 0]])
    queries = make_vectors(query_matrix, floors=np.array([9_900, 2_000, 10_100]))
    candidate_counts = {
        rows.item(): len(columns)
        for rows, columns in inner_product._prune_candidates(queries, bucket)
    }
    assert candidate_counts == {0: 19, 1: 400}


def test_empty_tables(spark):
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    nonempty_df = make_df(spark, [(1, [1])], VECTORS_SCHEMA)
    assert top_inner_products(empty_df, nonempty_df, 3).count() == 0
    assert top_inner_products(nonempty_df, empty_df, 3).count() == 0


def test_partial_products_prune_equal_norm_vectors_without_false_negatives():
    directions = np.random.default_rng(5).normal(size=(4_200, 64))
    matrix = np.floor(
        64 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    )
    matrix = matrix[np.argsort(-np.linalg.norm(matrix, axis=1))].astype(np.int8)
    scores = matrix[::21].astype(int) @ matrix.T
    thresholds = np.sort(scores)[:, -20]
    candidate_mask = np.zeros(scores.shape, bool)
    for rows, columns in inner_product._prune_candidates(
        make_vectors(matrix[::21], thresholds), make_vectors(matrix)
    ):
        candidate_mask[np.ix_(rows, columns)] = True
    assert (
        candidate_mask[scores >= thresholds[:, None]].all()
        and candidate_mask.mean() < 0.2
    )
