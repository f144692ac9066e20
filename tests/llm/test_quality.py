import random

import numpy as np
import pytest

from quadrille.llm import jobs, quality
from quadrille.llm.logistic import fit_calibration, sigmoid
from quadrille.llm.quality import CoTrainingParams, score_quality
from tests.llm.support import DOCUMENTS_SCHEMA
from tests.support import make_df, read_arrow_table, to_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_corpus(count):
    """Generate synthetic documents: prose for even IDs and spam for odd IDs."""
    rng = random.Random(0)

    def make_text(is_prose):
        words = [
            "".join(rng.choices("etaoinshr", k=rng.randint(2, 8)))
            for _ in range(rng.randint(30, 90))
        ]
        return (
            " ".join(words) + "."
            if is_prose
            else f"{words[0].upper()}!!! " * len(words)
        )

    return [(n, make_text(n % 2 == 0), "en", f"s{n % 2}", 0) for n in range(count)]


def test_calibration_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(20_000, 1))
    calibration = fit_calibration(
        scores, (rng.random(20_000) < sigmoid(2 * scores[:, 0] - 1)).astype(float)
    )
    assert [*calibration.weights, calibration.bias] == pytest.approx([2, -1], abs=0.1)


def test_views_exchange_pseudo_labels_for_new_unlabelled_documents(spark, monkeypatch):
    calls = []

    def spy_most_confident(scored_df, view, *args, original=quality._most_confident):
        calls.append((view, dict(pseudo_labels := original(scored_df, view, *args))))
        return pseudo_labels

    monkeypatch.setattr(quality, "_most_confident", spy_most_confident)
    docs_df = make_df(spark, make_corpus(300), DOCUMENTS_SCHEMA)
    labels_df = make_df(spark, [(n, 1 - n % 2) for n in range(40)], LABELS_SCHEMA)
    scores = score_quality(
        docs_df, labels_df, CoTrainingParams(rounds=2, pseudo_labels=20)
    ).collect()
    assert [(view, len(pseudo_labels)) for view, pseudo_labels in calls] == [
        ("content", 20),
        ("metadata", 20),
    ] * 2
    assert all(
        n >= 40 and label == 1 - n % 2
        for _, pseudo_labels in calls
        for n, label in pseudo_labels.items()
    )
    assert not calls[0][1].keys() & calls[2][1].keys()
    assert len(scores) == 300 and all(
        row.keep == (row.doc_id % 2 == 0) for row in scores
    )


def test_co_training_generalizes_to_unlabelled_source(spark):
    def compute_unlabelled_spam_metadata_score(rounds):
        scores_df = score_quality(
            docs_df, labels_df, CoTrainingParams(rounds=rounds, pseudo_labels=200)
        )
        return (
            scores_df.where("doc_id >= 40 AND doc_id % 2 = 1")
            .toPandas()
            .metadata_score.mean()
        )

    # Both classes have the same layout, so initially only the content view separates the two unlabelled sources.
    prose = make_corpus(480)[::2]
    rows = [
        (n, text.upper() if n % 2 else text, "en", f"s{n % 2}{n < 40}", 0)
        for n, (_, text, *_) in enumerate(prose)
    ]
    docs_df = make_df(spark, rows, DOCUMENTS_SCHEMA)
    labels_df = make_df(spark, [(n, 1 - n % 2) for n in range(40)], LABELS_SCHEMA)
    assert (
        compute_unlabelled_spam_metadata_score(rounds=1)
        < 0.25
        < compute_unlabelled_spam_metadata_score(rounds=0)
    )


def test_document_quality_job_scores_all_documents_and_agrees_with_labels(
    spark, data_dir
):
    scores_pdf = jobs.document_quality(spark, data_dir).toPandas()
    labelled_pdf = scores_pdf.merge(
        read_arrow_table(data_dir, "labels").to_pandas().dropna()
    )
    assert (
        len(scores_pdf) == read_arrow_table(data_dir, "documents").num_rows
        and (labelled_pdf.keep == labelled_pdf.quality).mean() >= 0.9
    )


def test_pseudo_label_selection_breaks_confidence_ties_by_smallest_id(spark):
    scored_df = spark.range(9, -1, -1).selectExpr(
        "id", "if(id < 5, 9D, -9D) AS content"
    )
    pseudo_labels = quality._most_confident(
        scored_df, "content", [(0, 1.0)], 0.5, CoTrainingParams(pseudo_labels=4)
    )
    assert pseudo_labels == [(1, 1), (2, 1), (5, 0), (6, 0)]


def test_handles_edge_case_rows(spark):
    rows = make_corpus(60)
    rows += [
        rows[0],
        (None, *rows[0][1:]),
        (60, None, None, None, None),
        (61, "", "", "", 0),
    ]
    rows.append((62, "AB!!! " * 300_000, "en", "s1", 0))
    labels = [
        *((n, 1 - n % 2) for n in range(40)),
        (0, 1),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (999, 0),
    ]
    docs_df = make_df(
        spark, [(*row, "clash") for row in rows], f"{DOCUMENTS_SCHEMA}, content string"
    )
    scores = score_quality(
        docs_df, make_df(spark, labels, LABELS_SCHEMA), CoTrainingParams(rounds=1)
    ).collect()
    assert len(scores) == len(rows) and all(
        0 <= probability <= 1 for row in scores for probability in row[1:4]
    )
    assert len({row.score for row in scores if row.doc_id in (0, None)}) == 1
    assert [row.keep for row in scores if row.doc_id == 62] == [False]


def test_handles_no_labels_single_label_and_empty_input(spark):
    docs_df = make_df(spark, make_corpus(2), DOCUMENTS_SCHEMA)
    labels_df = make_df(spark, [(0, 1)], LABELS_SCHEMA)
    assert to_sorted_tuples(score_quality(docs_df, labels_df.limit(0))) == [
        (n, 0.5, 0.5, 0.5, True) for n in range(2)
    ]
    assert all(
        row.keep
        for row in score_quality(
            docs_df, labels_df, CoTrainingParams(rounds=1)
        ).collect()
    )
    assert score_quality(docs_df.limit(0), labels_df).isEmpty()


def test_predicts_held_out_corpus_labels(spark, data_dir):
    docs_df, labels_df = (
        jobs.read_corpus_table(spark, data_dir, table)
        for table in ("documents", "labels")
    )
    scores_pdf = score_quality(docs_df, labels_df.where("doc_id % 3 != 0")).toPandas()
    held_out_pdf = scores_pdf[scores_pdf.doc_id % 3 == 0].merge(
        read_arrow_table(data_dir, "labels").to_pandas().dropna()
    )
    assert (
        len(scores_pdf) == docs_df.count()
        and (held_out_pdf.keep == held_out_pdf.quality).mean() >= 0.9
    )
    assert held_out_pdf.keep[held_out_pdf.quality == 1].mean() > 0.97
