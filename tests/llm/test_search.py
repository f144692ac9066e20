import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from quadrille.llm import jobs, jobs_sql
from quadrille.llm.query_blocks import TopKHits
from quadrille.llm.search import Shard, _index_shard, build_index, quantise, search
from tests.llm.support import assert_no_shuffle, run_corpus_sql
from tests.support import INF, NAN, assert_same_rows, make_df, to_sorted_tuples

SCHEMA = "vec_id bigint, embedding array<double>"


def make_shard(matrix):
    fields = _index_shard(np.arange(len(matrix)), pa.array(matrix.tolist()))
    return Shard.from_row(pa.array([fields])[0])


def reference_top_k(matrix, query, k, skip=None):
    ranked = sorted(
        (-int(row @ query), vec_id)
        for vec_id, row in enumerate(matrix)
        if vec_id != skip
    )
    return [(vec_id, -neg_score) for neg_score, vec_id in ranked[:k]]


@pytest.mark.parametrize(
    ("spread", "density"), [(1, 1), (40, 1), (10**8, 1), (40, 0.05), (40, 0)]
)
def test_shard_search_matches_brute_force(spread, density):
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(0, spread, (600, 24)) * (rng.random((600, 24)) < density)
    ).astype(np.int64)
    shard = make_shard(matrix)
    for query in [*matrix[:25], -matrix[0], 0 * matrix[0]]:
        top_k = TopKHits(7)
        shard.search(query, top_k)
        assert list(zip(top_k.ids, top_k.scores, strict=True)) == reference_top_k(
            matrix, query, 7
        )


def test_pruning_leaves_few_candidates_to_rescore():
    matrix = np.random.default_rng(0).normal(0, 32, (4_000, 64)).astype(np.int64)
    shard = make_shard(matrix)
    assert max(len(shard.possible_members(query, 5)) for query in matrix[:20]) <= 250
    assert not len(shard.possible_members(matrix[0], 5, threshold=10**400))


def test_search_across_shards_and_blocks_matches_brute_force_with_ties(spark, tmp_path):
    matrix = np.random.default_rng(1).integers(-9, 9, (300, 6))
    matrix[::3] = matrix[0]
    vectors_df = quantise(
        make_df(spark, enumerate(matrix.astype(float).tolist()), SCHEMA), scale=1
    )
    build_index(vectors_df, shard_values=300).write.parquet(str(tmp_path / "index"))
    hits_df = search(
        spark.read.parquet(str(tmp_path / "index")),
        vectors_df.filter("id < 40"),
        4,
        block_bytes=1_500,
    )
    expected = [
        (n, rank, *hit)
        for n in range(40)
        for rank, hit in enumerate(reference_top_k(matrix, matrix[n], 4, n), 1)
    ]
    assert_same_rows(hits_df, expected)


def test_handles_edge_case_vectors(spark):
    valid = [(0, [1.0, -0.001]), (1, [0.5]), (1, [0.5]), (2, []), (3, [0.0, 1.0, 7.0])]
    invalid = [(4, None), (5, [None, 1.0]), (6, [NAN]), (7, [-INF]), (None, [1.0])]
    vectors_df = quantise(
        make_df(
            spark, [(*row, "clash") for row in valid + invalid], f"{SCHEMA}, id string"
        )
    )
    index_df = build_index(vectors_df)
    assert to_sorted_tuples(search(index_df, vectors_df.filter("id = 0"), 5)) == [
        (0, 1, 1, 256 * 128),
        (0, 2, 2, 0),
        (0, 3, 3, -256),
    ]
    assert to_sorted_tuples(
        search(index_df, vectors_df.filter("id = 0"), 1, skip_own=False)
    ) == [(0, 1, 0, 256 * 256 + 1)]
    assert (
        search(index_df, vectors_df.limit(0), 5).isEmpty()
        and search(build_index(vectors_df.limit(0)), vectors_df, 5).isEmpty()
    )


def test_large_magnitude_vectors_raise_only_when_returned_score_overflows(spark):
    rows = enumerate(
        [
            [1.0, 0.0],
            [1e7, 0.0],
            [9e6, 1.0],
            [0.5, 1e30],
            [-1.7e308, 0.0],
            [3e6, -0.004],
        ]
    )
    vectors_df = quantise(make_df(spark, rows, SCHEMA))
    index_df = build_index(vectors_df)
    assert [
        row[2:]
        for row in to_sorted_tuples(search(index_df, vectors_df.filter("id = 0"), 4))
    ] == [
        (1, 65_536 * 10**7),
        (2, 65_536 * 9 * 10**6),
        (5, 65_536 * 3 * 10**6),
        (3, 32_768),
    ]
    assert to_sorted_tuples(search(index_df, vectors_df.filter("id IN (1, 5)"), 2)) == [
        (1, 1, 2, 65_536 * 9 * 10**13),
        (1, 2, 5, 65_536 * 3 * 10**13),
        (5, 1, 1, 65_536 * 3 * 10**13),
        (5, 2, 2, 65_536 * 27 * 10**12 - 512),
    ]
    with pytest.raises(
        PySparkException, match="score of 3 for query 2 does not fit 64 bits"
    ):
        search(index_df, vectors_df.filter("id = 2"), 1).collect()


def test_handles_high_dimensional_vectors(spark):
    matrix = np.random.default_rng(2).integers(-3, 4, (4, 200_000))
    vectors_df = quantise(
        make_df(spark, enumerate(matrix.astype(float).tolist()), SCHEMA), scale=1
    )
    hits_df = search(build_index(vectors_df), vectors_df.filter("id = 0"), 2)
    assert [row[2:] for row in to_sorted_tuples(hits_df)] == reference_top_k(
        matrix, matrix[0], 2, skip=0
    )


def test_search_does_not_shuffle_index(spark, monkeypatch):
    def spy_map_in_arrow(df, *args, original=type(spark.range(0)).mapInArrow):
        calls.append(assert_no_shuffle(df))
        return original(df, *args)

    vectors_df = quantise(
        spark.range(99).selectExpr("id AS vec_id", "array(id, 1) AS embedding")
    )
    calls = []
    index_df = build_index(vectors_df, shard_values=50)
    monkeypatch.setattr(type(index_df), "mapInArrow", spy_map_in_arrow)
    assert (
        search(index_df, vectors_df, 1, block_bytes=2_000).count() == 99
        and len(calls) == 2
    )


def test_nearest_embeddings_job_matches_sql(spark, data_dir):
    expected = run_corpus_sql(data_dir, jobs_sql.NEAREST_EMBEDDINGS_SQL)
    assert_same_rows(jobs.nearest_embeddings(spark, data_dir), expected)
