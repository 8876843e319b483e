"""Test the random projection forest against all-pairs cosine similarity."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hazecast.llm import queries, queries_sql
from hazecast.llm.projection_forest import ForestConfig, cluster_by_cosine
from hazecast.llm.ragged import Ragged
from tests.compare import assert_same_rows
from tests.llm.corpora import run_corpus_sql, table, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_query_finds_all_similar_pairs_with_skewed_clusters(spark, tmp_path):
    rng = np.random.default_rng(0)
    centroids = l2_normalize(rng.normal(size=(700, 32)))
    cluster_ids = np.where(np.arange(3000) % 3, rng.integers(0, 700, 3000), 0)
    vectors = centroids[cluster_ids] + rng.normal(0, 0.025, (3000, 32))
    vectors[100:140] = vectors[99]
    embeddings = {
        "vec_id": rng.permutation(3000),
        "embedding": list(vectors.astype(np.float32)),
        "label": (rng.random(3000) < 0.2).astype(np.int32),
    }
    pq.write_table(pa.table(embeddings), tmp_path / "embeddings.parquet")
    expected = run_corpus_sql(queries_sql.EMBEDDING_COMPONENTS, str(tmp_path))
    assert expected["n_links"].to_numpy().sum() > 100_000
    assert_same_rows(
        queries.embedding_components(spark, str(tmp_path)).toArrow(), expected
    )


@pytest.mark.parametrize("depth", [ForestConfig().depth(1), 6, 22])
def test_recall_at_threshold_holds_at_any_depth(depth):
    rng = np.random.default_rng(depth)
    left = l2_normalize(rng.normal(size=(2000, 64)))
    orthogonal = rng.normal(size=(2000, 64))
    orthogonal = l2_normalize(
        orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
    )
    right = 0.98 * left + np.sqrt(1 - 0.98**2) * orthogonal
    sides = (Ragged.from_rows(list(side), float) for side in (left, right))
    left_leaves, right_leaves = (ForestConfig().leaves(side, depth) for side in sides)
    assert (
        np.mean(
            [
                bool(set(a) & set(b))
                for a, b in zip(left_leaves, right_leaves, strict=True)
            ]
        )
        >= 0.999
    )
    assert left_leaves.sizes.mean() == pytest.approx(8 * 1.08**depth, rel=0.1)


def test_invalid_and_unmatched_vectors_are_singletons(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 2)]
    rows += [(23, [1.0, 2.0, 0.0], 1), (24, [-1.0, -2.0], 1), (None, [1.0, 2.0], 1)]
    similar_rows = [
        (30, [1e-300, 2e-300], 1),
        (31, [1e300, 2e300], 1),
        (32, [1.0, 2.1], 1),
    ]
    df = with_clashing_columns(
        table(spark, SCHEMA, [*rows, *similar_rows, similar_rows[2]])
    )
    actual = sorted(map(tuple, cluster_by_cosine(df, scope_col="label").collect()))
    assert actual[:-3] == [(vec_id, 0, vec_id, True) for vec_id, *_ in rows[:-1]]
    assert actual[-3:] == [(30, 2, 30, True), (31, 2, 30, False), (32, 2, 30, False)]


def test_empty_input(spark):
    assert cluster_by_cosine(table(spark, SCHEMA, [])).collect() == []
