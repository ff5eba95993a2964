import math

import numpy as np
import pytest

from quillwake.llm.neighbours import MultiIndex, Quantiser, nearest_neighbours
from tests.llm.support import with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def test_probe_finds_all_codes_within_hamming_radius():
    rng = np.random.default_rng(0)
    query = rng.random(128) < 0.5
    codes = query ^ (rng.random((3000, 128)) < rng.random((3000, 1)))
    distances = (codes ^ query).sum(axis=1)
    retrieved = []
    for radius, indices, probe_distances in MultiIndex(codes).probe(query):
        retrieved += indices.tolist()
        assert probe_distances.tolist() == distances[indices].tolist()
        assert set(np.flatnonzero(distances <= radius)) <= set(retrieved)
        assert radius > 20 or len(retrieved) < 1000
    assert sorted(retrieved) == list(range(3000))


def test_learned_rotation_beats_random_rotation_on_rotated_hypercube():
    rng = np.random.default_rng(0)
    rotation, baseline_rotation = (
        np.linalg.qr(rng.standard_normal((64, 64)))[0] for _ in range(2)
    )
    sample = rng.choice([-1.0, 1.0], (40, 64)).repeat(20, axis=0) @ rotation
    quantiser = Quantiser.fit(sample, 64)
    centred = sample - quantiser.mean
    assert np.allclose(quantiser.projection.T @ quantiser.projection, np.eye(64))
    assert (
        np.abs(centred @ quantiser.projection).mean()
        > 1.1 * np.abs(centred @ baseline_rotation).mean()
    )


@pytest.mark.parametrize("kind", ["isotropic", "clustered", "uneven", "wide"])
def test_recall_against_brute_force(spark, kind):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((2000, 300 if kind == "wide" else 48))
    if kind == "clustered":
        vectors += 3 * rng.standard_normal((20, 48)).repeat(100, axis=0) + 5
    if kind == "uneven":
        vectors *= rng.lognormal(0, 1, (2000, 1))
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    actual = nearest_neighbours(
        vectors_df, queries_df, 10, shard_rows=1000, block_rows=60
    ).collect()

    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert len(actual) == 1000
    assert [row.score for row in actual] == pytest.approx(
        [scores[row[0], row[2]] for row in actual]
    )
    top_k_cutoffs = np.sort(scores, axis=1)[:, -10]
    assert (
        np.mean([scores[row[0], row[2]] >= top_k_cutoffs[row[0]] for row in actual])
        >= 0.93
    )


def test_breaks_ties_by_id_and_skips_invalid_rows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (1, [-1.0, 0.0]),
    ]
    rows += [
        (4, None),
        (5, []),
        (6, [0.0, -0.0]),
        (7, [9.0, None]),
        (8, [9.0, math.nan]),
    ]
    rows += [(9, [math.inf, 1.0]), (10, [9.0] * 5000), (None, [9.0, 9.0])]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "score", "shard", "block"
    )
    actual = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id > 3")
    ).collect()
    assert sorted(actual) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    assert nearest_neighbours(vectors_df, vectors_df).collect() == []
