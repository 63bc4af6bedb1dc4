import numpy as np
import pytest

from orderlake.llm import plans
from orderlake.llm.corpus import read_table
from orderlake.llm.graph import NO_NODE, Graph, robust_prune, rescale_vectors
from orderlake.llm.neighbours import GraphIndex, compute_recall
from tests.llm.support import with_colliding_columns
from tests.support import assert_rows_equal, make_df, collect_rows


def embeddings(spark, rows):
    return with_colliding_columns(
        make_df(spark, "vec_id long, embedding array<float>", rows)
    )


def brute_force_neighbours(df, k: int) -> list[tuple]:
    ids, vectors = map(
        np.array, zip(*collect_rows(df, "vec_id", "embedding"), strict=True)
    )
    neighbours = []
    for query in np.flatnonzero(ids % 20 == 0):
        scores = (vectors * vectors[query]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores)) if i != query][:k]
        neighbours += [
            (ids[query], rank, ids[i], round(scores[i], 9))
            for rank, i in enumerate(top_k, 1)
        ]
    return neighbours


def test_sample_corpus_search_has_high_recall_and_exact_scores(spark, corpus):
    exact = {
        (q, v): s
        for q, _, v, s in brute_force_neighbours(
            read_table(spark, corpus, "embeddings"), 20
        )
    }
    result = collect_rows(plans.nearest_neighbours(spark, corpus))
    hits = [(score, exact[q, v]) for q, _, v, score in result if (q, v) in exact]
    assert len(result) == len(exact)
    assert len(hits) >= 0.98 * len(exact)
    assert all(score == pytest.approx(expected, abs=2e-9) for score, expected in hits)


def test_recall_across_shards_with_dense_clusters_and_varying_norms(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 32)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[::3] = vectors[0] + rng.normal(0, 0.02, (1000, 32))
    vectors[1::9] = vectors[1]
    vectors[5] *= 1e30
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = GraphIndex.build(df, shard_rows=1000)
    queries = df.where("vec_id % 20 = 0")
    exact = index.search_exactly(queries, 20, block_rows=60)
    assert_rows_equal(
        exact,
        [row[:3] for row in brute_force_neighbours(df, 20)],
        "query_id",
        "rank",
        "vec_id",
    )
    assert compute_recall(index.search(queries, 20, block_rows=60), exact) >= 0.95


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [1, 0]),
        (2, [1, 5]),
        (4, [-1, 0]),
        (4, [9, 9]),
    ]
    rows += [(5, [1, 0, 0]), (None, [7, 7]), *enumerate(invalid_vectors, 10)]
    df = embeddings(spark, rows)
    result = GraphIndex.build(df, shard_rows=4).search(df.where("vec_id % 5 = 0"), 20)
    assert_rows_equal(result, [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 4, -1.0)])


def test_large_components_do_not_overflow(spark):
    df = embeddings(spark, [(0, [2.0**120, 0]), (1, [2.0**120, 1]), (2, [1, 0])])
    result = GraphIndex.build(df).search(df.where("vec_id = 0"), 2)
    assert_rows_equal(result, [(0, 1, 1, 2.0**240), (0, 2, 2, 2.0**120)])


def test_empty_table_has_no_neighbours(spark):
    df = embeddings(spark, [])
    assert GraphIndex.build(df).search(df, 20).isEmpty()


def test_robust_prune_keeps_diverse_neighbours_and_relaxes_with_alpha():
    points = np.array([[0, 0], [1, 0], [2, 0], [0, 3], [10, 0]], np.float32)
    node = np.array([0])
    candidates = np.array([[4, 2, NO_NODE, 1, 3]])
    assert robust_prune(points, node, candidates, 4, 1.0).tolist() == [
        [1, 3, NO_NODE, NO_NODE]
    ]
    assert robust_prune(points, node, candidates, 4, 1.2).tolist() == [
        [1, 3, 4, NO_NODE]
    ]


def test_full_width_beam_search_reaches_every_node():
    points = rescale_vectors(np.random.default_rng(4).normal(size=(300, 3)))
    result = Graph.build(points, degree=4, beam=8, alpha=1.2).search(points[:2], 300)
    assert (np.sort(result) == np.arange(300)).all()
