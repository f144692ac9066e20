import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from quadrille.llm import jobs, jobs_sql
from quadrille.llm.filter_audit import (
    audit_filters,
    flag_duplicates,
    removal_steps,
    text_statistics,
)
from tests.llm.support import run_corpus_sql
from tests.support import (
    append_table_file,
    make_arrow_table,
    assert_same_rows,
    make_df,
    physical_plan,
    settings,
    to_sorted_tuples,
)

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def apply_filter_permutations(rows, names):
    """Apply the filters in every order to rows of (group, failed filter names, is_good) and yield the expected audit rows."""
    for group in {row[0] for row in rows}:
        group_rows, audit_rows, totals = (
            [row[1:] for row in rows if row[0] == group],
            [],
            Counter(),
        )
        for order in permutations(names):
            remaining, already_removed = group_rows, []
            for step, name in enumerate(order, 1):
                removed, remaining = [row for row in remaining if name in row[0]], [
                    row for row in remaining if name not in row[0]
                ]
                redundant = sum(name in row[0] for row in already_removed)
                exclusive = sum(row[0] == {name} for row in group_rows)
                counts = (
                    len(remaining),
                    len(removed),
                    redundant,
                    exclusive,
                    sum(is_good for _, is_good in removed),
                )
                audit_rows.append((name, (group, ">".join(order), step, *counts)))
                already_removed, totals[name] = already_removed + removed, totals[
                    name
                ] + len(removed)
        yield from ((*audit_row, totals[name]) for name, audit_row in audit_rows)


def test_removal_step_is_first_failed_filter():
    failure_patterns = np.array([[0, 0, 0], [1, 0, 0], [0, 1, 1]], bool)
    assert removal_steps(
        failure_patterns, np.array([[0, 1, 2], [1, 2, 0], [2, 0, 1]])
    ).tolist() == [[3] * 3, [0, 2, 1], [1, 0, 0]]


@pytest.mark.parametrize("names", [["only"], ["short", "loud", "odd", "copy"]])
def test_audit_counts_match_brute_force_for_every_filter_order(spark, names):
    rng = np.random.default_rng(0)
    rows = [
        (
            ["en", "", None][n % 3],
            [[True, False, None][index] for index in rng.integers(3, size=len(names))],
            n % 5 < 2,
        )
        for n in range(200)
    ] * 2
    df = make_df(
        spark,
        [(*row, 0) for row in rows],
        "lang string, flags array<boolean>, kept boolean, part int",
    )
    failures = {name: col("flags")[index] for index, name in enumerate(names)}
    audit_df = audit_filters(
        df, failures, part=col("lang"), losses={"good": col("kept")}, separator=">"
    )
    reference_rows = [
        (lang or "", {name for name, flag in zip(names, flags) if flag}, is_good)
        for lang, flags, is_good in rows
    ]
    assert_same_rows(audit_df, apply_filter_permutations(reference_rows, names))
    assert audit_filters(df.limit(0), failures, part=lit(None)).isEmpty()


def test_text_statistics_handles_edge_cases(spark):
    texts = [None, "", " \t\n", "a A a\x0b\x0cÉ b\x1cB 🙂\r", "long word " * 200_000]
    expected = []
    for row_id, text in enumerate(text or "" for text in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        expected.append(
            (
                row_id,
                len(words),
                len(set(words)),
                len(text),
                len(re.findall("[A-Z]", text)),
            )
        )
    df = make_df(spark, enumerate(texts), "id bigint, text string")
    assert_same_rows(
        df.select("id", text_statistics("text").alias("counts")).select(
            "id", "counts.*"
        ),
        expected,
    )


def test_flag_duplicates_requires_smaller_key_and_avoids_skew(spark):
    rows = [(2, "a"), (1, "a"), (1, "a"), (None, "a"), (3, "b"), (4, None), (5, None)]
    df = make_df(
        spark, [(*row, 0) for row in rows], "doc_id bigint, sum string, is_copy int"
    )
    assert_same_rows(flag_duplicates(df, "sum"), [(*row, row[0] == 2) for row in rows])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(
            flag_duplicates(
                spark.range(99).selectExpr("id AS doc_id", "id % 2 AS sum"), "sum"
            )
        )
    assert (
        "Window" not in plan
        and len(re.findall(r"hashpartitioning\(doc_id#\w+, sum#", plan)) == 2
    )


def test_filter_thresholds_and_edge_case_rows(spark, tmp_path):
    words = [f"w{number:03}" for number in range(200)]
    texts = [
        words,
        words[1:],
        words[:100] * 2,
        [*words[:99], "w000"] * 2,
        [*words, "|"],
        words,
    ]
    texts += [
        [*(word.upper() for word in words[:count]), *words[count:], ""]
        for count in (30, 31)
    ]
    docs = [(n, " ".join(text), "en") for n, text in enumerate(texts)] + [
        (8, None, None),
        (9, "", "fr"),
        (9, "", "fr"),
    ]
    append_table_file(
        tmp_path,
        "labels",
        make_arrow_table(
            [(1, 1, 0), (1, 1, 0), (5, None, 1), (None, 1, 1), (77, 1, 1)],
            LABELS_SCHEMA,
        ),
    )
    schema = "doc_id bigint, text string, lang string, words string"
    folder = append_table_file(
        tmp_path,
        "documents",
        make_arrow_table([(*doc, "clash") for doc in docs], schema),
    )
    audit_rows = to_sorted_tuples(jobs.filter_interactions(spark, folder))
    assert audit_rows == to_sorted_tuples(
        run_corpus_sql(folder, jobs_sql.FILTER_INTERACTIONS_SQL)
    )
    assert [row[3:] for row in audit_rows if row[:2] == ("en", "ABCDE")] == [
        (7 - step, 1, 0, 1, step == 0, step == 4, 120) for step in range(5)
    ]
    assert [row[3:7] for row in audit_rows if row[1:3] == ("EABCD", 1)] == [
        (1, 0, 0, 0),
        (7, 1, 0, 1),
        (0, 2, 0, 0),
    ]


def test_job_matches_reference_sql(spark, data_dir):
    expected = run_corpus_sql(data_dir, jobs_sql.FILTER_INTERACTIONS_SQL)
    assert_same_rows(jobs.filter_interactions(spark, data_dir), expected)
