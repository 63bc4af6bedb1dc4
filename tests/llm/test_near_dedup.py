import random
from itertools import combinations

import numpy as np
import pytest

from orderlake.llm import hyperminhash, near_dedup, plans, plans_sql
from orderlake.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import make_documents_df, apply_random_edits, generate_text, sql
from tests.support import assert_rows_equal, collect_rows


def brute_force_near_dedup(rows: list[tuple], threshold_percent: int) -> list[tuple]:
    shingles = {}
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words
        }
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            groups.update(
                dict.fromkeys(merged := groups[left_id] | groups[right_id], merged)
            )
    return [
        (n, len(shingles[n]), min(group), n == min(group))
        for n, group in groups.items()
    ]


def hashes(seed: int, size: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, size, np.uint64)


@pytest.fixture
def shipped(monkeypatch) -> list[tuple[int, int]]:
    """Use blocks of about 20 shingle sets and record (sets shuffled, max tile size) per pass."""
    pass_stats = []
    original_verified_forest = near_dedup._verified_forest

    def verified_forest_spy(tile_assignments, percent):
        tile_sizes = [
            size for _, size in tile_assignments.groupBy("tile").count().collect()
        ]
        pass_stats.append((sum(tile_sizes), max(tile_sizes, default=0)))
        return original_verified_forest(tile_assignments, percent)

    monkeypatch.setattr(near_dedup, "_BLOCK_WEIGHTS", (14_000, 14_000))
    monkeypatch.setattr(near_dedup, "_verified_forest", verified_forest_spy)
    return pass_stats


def test_sample_corpus_matches_all_pairs_reference(spark, corpus):
    expected = collect_rows(sql(corpus, plans_sql.NEAR_DUPLICATES, "documents"))
    assert not all(is_kept for *_, is_kept in expected)
    assert_rows_equal(plans.near_duplicates(spark, corpus), expected)


def test_large_sparse_cluster_preserves_edges_across_blocks(
    spark, shipped, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_TASK_LINKS", 2)
    monkeypatch.setattr("orderlake.llm.corpus._BROADCAST_ROWS", 0)
    texts = [
        apply_random_edits(generate_text(1, 120), 1 + n % 5, n) for n in range(300)
    ] + [generate_text(2, 60)] * 100
    words = generate_text(3, 400).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 6)]
    random.Random(5).shuffle(texts)
    rows = list(enumerate(texts, -50))
    assert_rows_equal(
        find_near_duplicate_groups(make_documents_df(spark, rows), 85),
        brute_force_near_dedup(rows, 85),
    )
    assert len(shipped) == 2
    assert max(max_tile_size for _, max_tile_size in shipped) < 90


def test_large_dense_cluster_has_linear_shuffle_cost(spark, shipped):
    rows = [(n, apply_random_edits(generate_text(1, 300), 1, n)) for n in range(600)]
    groups = find_near_duplicate_groups(make_documents_df(spark, rows))
    assert_rows_equal(groups.groupBy("component_id").count(), [(0, 600)])
    assert sum(total for total, _ in shipped) < 3 * len(rows)


def test_shared_boilerplate_has_linear_shuffle_cost(spark, shipped):
    rows = [
        (n, f"{generate_text(1, 150)} {generate_text(1000 + n, 50)}")
        for n in range(600)
    ]
    assert find_near_duplicate_groups(make_documents_df(spark, rows)).where(
        "kept"
    ).count() == len(rows)
    assert len(rows) / 2 < sum(total for total, _ in shipped) < 3 * len(rows)


def test_threshold_is_exact_and_short_texts_form_one_shingle(spark):
    words = generate_text(7, 104).split()
    texts = [
        " ".join(words),
        " ".join(words[:89]),
        " ".join(words[16:]),
        None,
        "",
        " \n",
        "",
    ]
    texts += [
        "One Two",
        "one\ttwo ",
        "two one",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "a " * 5,
        "a " * 9,
    ]
    texts += [
        generate_text(8, 100_000),
        apply_random_edits(generate_text(8, 100_000), 500, 1),
    ]
    rows = list(enumerate(texts))
    expected = brute_force_near_dedup(rows, 85)
    assert [component for _, _, component, _ in expected[:3]] == [0, 0, 2]
    assert_rows_equal(
        find_near_duplicate_groups(make_documents_df(spark, rows), 85), expected
    )


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text(9, 200)
    rows = [
        (1, text),
        (1, text),
        (2, apply_random_edits(text, 2, 1)),
        (None, text),
        (3, None),
        (4, None),
    ]
    docs = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df, [(1, "x"), (None, "x"), (3, "x"), (4, "x")], "doc_id", "kept"
    )
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 3 << 56 | 0b1_0000000101 << 40
    registers = hyperminhash.build_sketches(
        [np.array([min_hash | 1 << 52, min_hash], np.uint64), hashes(0, 0)]
    )
    assert registers[0, 3] == 3 << 10 | 0b101
    assert np.count_nonzero(registers) == 1


@pytest.mark.parametrize("size", [20, 200, 4000])
def test_sets_at_threshold_share_lsh_band_and_pass_jaccard_prefilter(size):
    num_unshared = size * 15 // 100
    pools = [hashes(seed, size) for seed in range(300)]
    left = hyperminhash.build_sketches([pool[num_unshared // 2 :] for pool in pools])
    right = hyperminhash.build_sketches(
        [pool[: num_unshared // 2 - num_unshared] for pool in pools]
    )
    keys = [
        hyperminhash.compute_band_keys(sketches, hyperminhash.choose_band_width(0.85))
        for sketches in (left, right)
    ]
    assert (keys[0] == keys[1]).any(axis=1).all()
    assert not (keys[0][1:] == keys[1][:-1]).any()
    estimates = [
        hyperminhash.estimate_jaccard(
            left_sketch, size, right_sketch[None], np.array([size])
        )[0]
        for left_sketch, right_sketch in zip(left, right, strict=True)
    ]
    assert np.mean(estimates) == pytest.approx(0.85, abs=0.005)
    assert min(estimates) > hyperminhash.min_jaccard_estimate(0.85)


@pytest.mark.parametrize("sizes", [(150, 150), (5000, 5000), (500, 5000)])
def test_random_collisions_match_expected_count(sizes):
    left, right = (
        hyperminhash.build_sketches([hashes(2 * n + side, size) for n in range(300)])
        for side, size in enumerate(sizes)
    )
    mean_collisions = ((left[:, None] == right) & (right > 0)).sum(axis=2).mean()
    assert mean_collisions == pytest.approx(
        hyperminhash.expected_collisions(*sizes), rel=0.15
    )
