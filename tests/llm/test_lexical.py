import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quadrille.llm import jobs, jobs_sql, lexical
from quadrille.llm.lexical import index_documents, load_impact_lists, search_documents
from quadrille.llm.query_blocks import TopKHits
from tests.llm.support import run_corpus_sql
from tests.support import assert_same_rows, make_df

DOCS = "doc_id bigint, text string"
QUERIES = "query_id bigint, text string"


def reference_terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_search(docs, queries, k):
    doc_tfs = [
        (doc_id, Counter(reference_terms(text)))
        for doc_id, text in docs
        if reference_terms(text)
    ]
    total_terms = sum(tf.total() for _, tf in doc_tfs)
    doc_freqs = Counter(term for _, tf in doc_tfs for term in tf)
    for query_id, query in queries:
        hits, query_tf = [], Counter(reference_terms(query))
        for doc_id, tf in doc_tfs:
            length_norm, score = 75 + 25 * tf.total() * len(doc_tfs) // total_terms, 0
            for term, query_freq in query_tf.items():
                idf = math.floor(
                    1000 * math.log((2 * len(doc_tfs) + 2) / (2 * doc_freqs[term] + 1))
                )
                score += (
                    query_freq
                    * idf
                    * (10**9 * tf[term] // (1000 * tf[term] + 12 * length_norm))
                )
            hits += [(-score, doc_id)] * (score > 0)
        yield from (
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(hits)[:k], 1)
        )


def random_texts(rng, count, word_limit):
    return [
        " ".join(f"w{n % 300}" for n in rng.zipf(1.3, rng.integers(1, word_limit)))
        for _ in range(count)
    ]


def build_posting_lists(texts, terms, ids=None):
    ids = np.arange(len(texts)) if ids is None else np.array(ids)
    [shard] = lexical._build_shard(
        ids, pa.array(texts), len(texts), sum(len(text.split()) for text in texts)
    )
    return load_impact_lists(shard.to_struct_array()[0], pa.array(terms))


def search_posting_lists(posting_lists, k):
    top_k = TopKHits(k)
    num_terms = len(posting_lists.bounds) - 1
    best_positions = posting_lists.search(
        np.arange(num_terms), np.ones(num_terms, np.int64), top_k
    )
    return top_k.ids.tolist(), best_positions.tolist()


@pytest.mark.parametrize("k", [1, 7])
def test_search_across_shards_and_blocks_matches_brute_force(spark, k):
    rng = np.random.default_rng(k)
    texts = random_texts(rng, 900, 60)
    texts[::3] = texts[:1] * 300
    docs = list(zip(rng.permutation(900).tolist(), texts, strict=True))
    queries = list(enumerate([*random_texts(rng, 30, 12), texts[0]]))
    index_df = index_documents(
        make_df(spark, docs, DOCS).repartition(2), shard_bytes=15_000
    )
    hits_df = search_documents(
        index_df, make_df(spark, queries, QUERIES), k, block_bytes=2_000
    )
    assert index_df.count() > 4
    assert_same_rows(hits_df, brute_force_search(docs, queries, k))


def test_best_position_advances_past_sorted_access_depth(monkeypatch):
    monkeypatch.setattr(lexical, "_FIRST_STRIDE", 2)
    term_freqs = [(9, 7), (8, 5), (7, 9), (5, 8), *[(1, 1)] * 50]
    texts = [
        " ".join(["a"] * a + ["b"] * b + ["pad"] * (20 - a - b)) for a, b in term_freqs
    ]
    # Two sorted accesses per list reach a term frequency of 8 in each, which is not enough to stop early.
    # Random access for those documents also covers the postings with frequencies 7 and 5.
    assert search_posting_lists(build_posting_lists(texts, ["a", "b"]), k=1) == (
        [0],
        [4, 4],
    )


def test_search_continues_while_upper_bound_equals_kth_score():
    posting_lists = build_posting_lists(
        ["a b"] * 100 + ["a b c d"] * 900, ["a"], ids=range(1_000, 0, -1)
    )
    ids, [best_position] = search_posting_lists(posting_lists, k=2)
    assert ids == [901, 902] and 100 < best_position < 300


def test_shard_row_count_fits_in_16_bits():
    batch = pa.record_batch({"id": np.arange(10_000), "text": pa.repeat("a", 10_000)})
    sizes = [
        len(rows) for rows in lexical._group_into_shards(iter([batch] * 20), 12 << 20)
    ]
    assert sum(sizes) == 200_000 and max(sizes) < 2**16


def test_handles_edge_case_rows(spark):
    docs = [
        (1, None),
        (2, ""),
        (3, "?! _"),
        (4, "Straße É-é\x00X9"),
        (5, "x9 tea"),
        (5, "x9 tea"),
    ]
    docs += [(6, "tea"), (7, "pot"), (8, "long tea " * 200_000 + "end")]
    queries = [
        (1, None),
        (2, ""),
        (3, "unknown"),
        (4, "X9 x9,É STRAßE"),
        (5, "end teapot"),
        (6, "tea " * 100_000),
    ]
    docs_df = make_df(
        spark, [(*row, "clash") for row in [*docs, (None, "tea")]], f"{DOCS}, id string"
    )
    ignored_queries = [(None, "tea"), queries[3], (5, "zebra tea")]
    queries_df = make_df(
        spark,
        [(*row, "clash") for row in queries + ignored_queries],
        f"{QUERIES}, term string",
    )
    index_df = index_documents(docs_df.coalesce(1), shard_bytes=1_000)
    assert_same_rows(
        search_documents(index_df, queries_df, 20),
        brute_force_search(docs, queries, 20),
    )
    assert search_documents(index_df, queries_df.limit(0), 20).isEmpty()
    assert search_documents(
        index_documents(docs_df.filter("doc_id < 4")), queries_df, 20
    ).isEmpty()
    assert index_documents(docs_df.limit(0)).isEmpty()


def test_benchmark_matches_job_agrees_with_sql(spark, data_dir):
    assert_same_rows(
        jobs.benchmark_matches(spark, data_dir),
        run_corpus_sql(data_dir, jobs_sql.BENCHMARK_MATCHES_SQL),
    )
