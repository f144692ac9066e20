import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from quadrille.llm import frames, jaccard, jobs, jobs_sql, shingles, tiles
from quadrille.llm.components import connected_components
from quadrille.llm.jaccard import drop_near_duplicates, jaccard_join
from quadrille.llm.shingles import frequent_shingles, lookup_shingle_counts, shingle_set
from tests.llm.support import run_corpus_sql
from tests.support import assert_same_rows, make_df, settings, to_sorted_tuples

SCHEMA = "doc_id bigint, text string"


def reference_shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {()}


def all_pairs_join(texts, width, threshold):
    sets = {doc_id: reference_shingles(text, width) for doc_id, text in texts}
    components, link_counts = {doc_id: doc_id for doc_id in sets}, dict.fromkeys(
        sets, 0
    )
    for left, right in combinations(sets, 2):
        if sets[left] and len(sets[left] & sets[right]) >= threshold * len(
            sets[left] | sets[right]
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            low, high = sorted((components[left], components[right]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return [
        (doc_id, len(sets[doc_id]), components[doc_id], link_counts[doc_id])
        for doc_id in sets
    ]


def make_near_duplicate_corpus(rng):
    """Generate clusters of near-duplicates by successive edits, so many pairs fall near the similarity threshold."""
    texts = []
    for length in (3, 9, 25, 60, 200):
        cluster = [[f"w{rng.randrange(40)}" for _ in range(length)]]
        for _ in range(60):
            words = rng.choice(cluster)
            pos = rng.randrange(length)
            cluster.append(
                rng.choice(
                    [
                        words,
                        words[1:],
                        [*words, f"x{pos}"],
                        words[:pos] + words[pos + 1 :],
                    ]
                )
            )
        texts += map(" ".join, cluster)
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        " \n",
        "a",
        "A\x0bb\x0cC",
        "É é a\xa0b \x1c",
        "a b a b a b",
        "a b c d e",
    ],
)
def test_hashed_shingle_count_matches_reference(text):
    assert len(shingle_set(text and text.encode(), 4)) == len(
        reference_shingles(text, 4)
    )


def test_folded_signature_distance_never_exceeds_symmetric_difference():
    rng = np.random.default_rng(0)
    for _ in range(200):
        hashes = np.unique(rng.integers(0, 2**64, rng.integers(1, 700), np.uint64))
        left, right = (
            hashes[rng.random(len(hashes)) < rng.uniform(0.5, 1)] for _ in range(2)
        )
        bitmaps = tiles._fold_signatures(
            [tiles.signature(left), tiles.signature(right)]
        )
        assert np.bitwise_count(bitmaps[0] ^ bitmaps[1]).sum() <= len(
            np.setxor1d(left, right)
        )


def test_frequent_shingles_returns_top_counts_over_distinct_sets(spark):
    texts = [text.encode() for _, text in make_near_duplicate_corpus(random.Random(3))]
    expected = Counter(
        shingle
        for hashes in {tuple(shingle_set(text, 3).tolist()) for text in texts}
        for shingle in hashes
    )
    texts_df = make_df(
        spark, [(text,) for text in [*texts, None]], "text binary"
    ).coalesce(1)
    counts = lookup_shingle_counts(
        np.array(list(expected), np.uint64),
        *frequent_shingles(texts_df, 3, len(expected)),
    )
    assert counts.tolist() == [count if count > 1 else 0 for count in expected.values()]

    frequent, counts = frequent_shingles(texts_df, 3, 300)
    assert 0 < len(frequent) <= 300 < sum(count > 1 for count in expected.values())
    assert set(frequent.tolist()) == {
        shingle for shingle, count in expected.items() if count >= counts.min()
    }


def test_frequent_shingles_counts_across_chunks_and_excludes_singletons(
    spark, monkeypatch
):
    monkeypatch.setattr(shingles, "CHUNK_SHINGLES", 1_000)
    texts_df = spark.range(0, 3_000, 1, 7).selectExpr(
        "binary(concat(id, if(id % 3 = 0, ' a b', ' c'))) AS text"
    )
    frequent, [count] = frequent_shingles(texts_df, 2, 100)
    assert (
        frequent.tolist() == shingle_set(b"a b", 2).tolist()
        and 1_000 - 7 <= count <= 1_000
    )


@pytest.mark.parametrize("options", [{}, {"max_frequent": 0}])
def test_jaccard_join_matches_all_pairs_reference(spark, options):
    texts = make_near_duplicate_corpus(random.Random(1))
    assert_same_rows(
        jaccard_join(make_df(spark, texts, SCHEMA), **options),
        all_pairs_join(texts, 5, Fraction(4, 5)),
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_jaccard_join_is_unaffected_by_small_blocks_skew_and_shuffle_joins(
    spark, monkeypatch, count_links
):
    monkeypatch.setattr(tiles, "CHAIN_BLOCK_SETS", 2)
    monkeypatch.setattr(tiles, "BLOCK_SETS", 4)
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 4)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    texts = make_near_duplicate_corpus(random.Random(2))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        docs_df = make_df(spark, texts, SCHEMA)
        joined_df = jaccard_join(
            docs_df,
            shingle_words=2,
            threshold=0.9,
            count_links=count_links,
            max_frequent=200,
        )
        assert_same_rows(
            joined_df,
            [
                row[: 3 + count_links]
                for row in all_pairs_join(texts, 2, Fraction(9, 10))
            ],
        )


def test_large_near_duplicate_cluster_is_connected_with_few_tiles_per_set(
    spark, tmp_path, monkeypatch
):
    avg_tile_counts = []

    def spy_compare(assignments_df, *args, original=tiles._compare):
        avg_tile_counts.append(
            assignments_df.selectExpr("avg(last_other - first_other + 1)").first()[0]
        )
        return original(assignments_df, *args)

    monkeypatch.setattr(tiles, "_compare", spy_compare)
    docs_df = spark.range(6_000).selectExpr(
        "id AS doc_id", "concat(string(sequence(1, 40)), ' ', id) AS text"
    )
    assert [row.doc_id for row in drop_near_duplicates(docs_df).collect()] == [
        0
    ] and max(avg_tile_counts) <= 3
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    components_df = (
        jobs.similar_documents(spark, str(tmp_path)).groupBy("component_id").count()
    )
    assert to_sorted_tuples(components_df) == [(0, 6_000)] and max(avg_tile_counts) <= 3


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    def make_text(count, prefix=""):
        return " ".join(f"{prefix}{n}" for n in range(count))

    texts = [
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, "Two words"),
        (5, "two\nWORDS "),
        (6, make_text(23)),
        (7, make_text(20)),
    ]
    texts += [
        (8, make_text(23, "a")),
        (9, make_text(19, "a")),
        (10, make_text(150_000, "b")),
        (11, make_text(140_000, "b")),
    ]
    rows = [(*row, "clash", 0) for row in [*texts, texts[3], (None, "two words")]]
    joined_df = jaccard_join(
        make_df(spark, rows, f"{SCHEMA}, size string, group int"),
        shingle_words=4,
        threshold=0.85,
    )
    expected = all_pairs_join(texts, 4, Fraction(85, 100))
    assert [component for _, _, component, _ in expected] == [
        1,
        2,
        3,
        4,
        4,
        6,
        6,
        8,
        9,
        10,
        10,
    ]
    assert_same_rows(joined_df, expected)


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(make_df(spark, [], SCHEMA)).isEmpty()


def test_drop_near_duplicates_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        ("a", 2, "same"),
        ("b", 1, "SAME"),
        ("b", 1, "SAME"),
        ("c", 3, None),
        ("d", 4, None),
        ("e", None, "same"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, rows, f"component_id string, {SCHEMA}")
    )
    assert to_sorted_tuples(deduplicated_df) == [rows[1], *rows[3:]]


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(-3_000, 40), 3_040)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(100, 200)), (7, 7)]
    expected = [
        *((node, -3_000) for node in range(-2_999, 40)),
        *((node, 100) for node in [*range(101, 200), 999]),
    ]
    assert_same_rows(
        connected_components(make_df(spark, edges, "a bigint, b bigint")), expected
    )


def test_similar_documents_job_matches_sql(spark, data_dir):
    assert_same_rows(
        jobs.similar_documents(spark, data_dir),
        run_corpus_sql(data_dir, jobs_sql.SIMILAR_DOCUMENTS_SQL),
    )
