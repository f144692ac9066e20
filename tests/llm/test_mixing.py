import random

import pytest

from quadrille.llm import frames, jobs
from quadrille.llm.mixing import mix_sources, repeat_documents
from tests.llm.support import assert_no_python_udfs, assert_no_shuffle
from tests.support import make_df, read_arrow_table, to_sorted_tuples

SCHEMA = "doc_id bigint, source string, text string"


def reference_targets(sizes, weights, budget, max_epochs):
    targets = {}
    while remaining := sizes.keys() - targets.keys():
        scale = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            weights[name] for name in remaining
        )
        capped = {
            name: max_epochs * sizes[name]
            for name in remaining
            if scale * weights[name] > max_epochs * sizes[name]
        }
        targets |= capped or {name: scale * weights[name] for name in remaining}
    return targets


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    # In code point order the weights are 3, 1, 2, 3. Capping "B" pushes the null source over its cap too.
    sizes = {"B": 10, "a": 100, "é": 110, None: 60}
    rows = [(n, source, "w " * size) for n, (source, size) in enumerate(sizes.items())]
    mixed_df = mix_sources(make_df(spark, rows, SCHEMA), (3, 1, 2), budget=1.5)
    assert_no_python_udfs(mixed_df)
    assert_no_shuffle(mixed_df)
    targets = dict(mixed_df.select("source", "target").collect())
    assert targets == pytest.approx({"B": 20, "a": 280 / 3, "é": 560 / 3, None: 120})


def test_handles_named_weights_edge_case_rows_and_infeasible_budget(spark):
    rows = [
        *[(1, "a", "x\x0by\xa0z")] * 2,
        (None, None, "w " * 200_000),
        (2, "b", "unwanted"),
        (3, "c", None),
    ]
    docs_df = make_df(spark, [(*row, "old") for row in rows], f"{SCHEMA}, size string")
    mixed_df = mix_sources(docs_df, {"a": 1, None: 1, "c": 5}, budget=9, max_epochs=3)
    actual = to_sorted_tuples(mixed_df.select("doc_id", "size", "target", "taken"))
    assert actual == [
        *[(1, 2, 12.0, 6)] * 2,
        (2, 1, 0.0, 0),
        (3, 0, 0.0, 0),
        (None, 200_000, 600_000.0, 600_000),
    ]
    assert to_sorted_tuples(repeat_documents(mixed_df).groupBy("epoch").count()) == [
        (0, 3),
        (1, 3),
        (2, 3),
    ]


def test_mix_sources_handles_empty_input(spark):
    assert mix_sources(make_df(spark, [], SCHEMA), (1,)).isEmpty()


def test_sampling_depends_on_seed_but_not_on_query_plan(spark, monkeypatch):
    rng = random.Random(0)
    docs_df = make_df(
        spark, [(n, f"s{n % 3}", "w " * rng.randint(1, 30)) for n in range(300)], SCHEMA
    )
    baseline, reseeded = (
        to_sorted_tuples(mix_sources(docs_df, (3, 1, 2), seed=seed)) for seed in (1, 2)
    )
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    assert (
        to_sorted_tuples(mix_sources(docs_df.repartition(5), (3, 1, 2), seed=1))
        == baseline
        != reseeded
    )


def test_source_mix_job_is_within_half_a_document_of_each_target(spark, data_dir):
    mixed_pdf = (
        jobs.source_mix(spark, data_dir)
        .toPandas()
        .merge(read_arrow_table(data_dir, "documents").to_pandas())
    )
    assert list(mixed_pdf["size"]) == [
        len((text or "").encode().split()) for text in mixed_pdf.text
    ]
    by_source = mixed_pdf.fillna({"source": "\U0010ffff"}).groupby("source")
    sizes = by_source["size"].sum().to_dict()
    targets = reference_targets(
        sizes, {name: (3, 1, 2)[i % 3] for i, name in enumerate(sorted(sizes))}, 1.5, 2
    )
    assert by_source.target.first().to_dict() == pytest.approx(targets)
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()
    assert (mixed_pdf.taken <= 2 * mixed_pdf["size"]).all() and (
        by_source.repeats.max() - by_source.repeats.min() <= 1
    ).all()
