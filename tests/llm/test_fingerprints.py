import hashlib
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import concat_ws

from quadrille.llm.fingerprints import (
    FINGERPRINT_DIGITS,
    delete_paragraphs,
    fingerprint,
    insert_paragraphs,
    estimate_jaccard,
)
from tests.llm.support import assert_no_python_udfs, assert_no_shuffle
from tests.support import make_df


def evaluate(spark, pairs, *columns):
    df = make_df(spark, pairs, "one string, other string").select(*columns)
    assert_no_python_udfs(df)
    assert_no_shuffle(df)
    return [tuple(row) for row in df.collect()]


def make_paragraphs(start, end):
    return "\n".join(f"paragraph {n}" for n in range(start, end))


def test_hash_lanes_are_sums_of_paragraph_hashes(spark):
    paragraphs = ["é😀", "twice", "twice", " "]
    [[digest]] = evaluate(spark, [("\n".join(paragraphs), None)], fingerprint("one"))
    lanes = sum(
        np.frombuffer(hashlib.sha512(paragraph.encode()).digest(), ">u4")
        for paragraph in paragraphs
    )
    assert len(digest) == FINGERPRINT_DIGITS and digest.startswith(
        lanes.astype(">u4").tobytes().hex()
    )


def plain_sign_sums(text):
    sums = np.zeros(128, np.int64)
    for sentence in filter(None, re.split(r"[.!?] +|[\n。]", text)):
        sentence_hash = xxhash.xxh64_intdigest(sentence.encode(), 42).to_bytes(
            8, "little"
        )
        words = [
            xxhash.xxh64_intdigest(
                sentence_hash, xxhash.xxh64_intdigest(n.to_bytes(4, "little"), 42)
            )
            for n in range(2)
        ]
        sums += [
            2 * (word >> (bit + offset) & 1) - 1
            for word in words
            for bit in range(32)
            for offset in (0, 32)
        ]
    return sums


def test_sign_lanes_and_similarity_match_reference_sentence_sums(spark):
    texts = (
        f"One. Twö! three。{make_paragraphs(0, 30)}",
        f"{make_paragraphs(10, 45)}\nOne. One",
    )
    left, right = map(plain_sign_sums, texts)
    [[digest, similarity]] = evaluate(
        spark,
        [texts],
        fingerprint("one"),
        estimate_jaccard(fingerprint("one"), fingerprint("other")),
    )
    assert digest.endswith(left.astype(">i2").tobytes().hex())
    assert similarity == pytest.approx(
        left @ right / (left @ left + right @ right - left @ right)
    )


def test_fingerprint_ignores_order_and_blank_lines_but_not_paragraph_counts(spark):
    equal_pairs = [("a\nb\nb", "b\n\na\nb\n"), (None, ""), (None, "\n")]
    different_pairs = [
        ("a\nb\nb", "a\na\nb"),
        ("a\na", ""),
        ("a b", "a\nb"),
        ("a", "A"),
    ]
    actual = evaluate(
        spark, equal_pairs + different_pairs, fingerprint("one") == fingerprint("other")
    )
    assert actual == [(True,)] * len(equal_pairs) + [(False,)] * len(different_pairs)


def test_incremental_updates_match_full_recomputation(spark):
    original = fingerprint("one")
    combined = fingerprint(concat_ws("\n", "other", "one"))
    invariants = (
        insert_paragraphs(original, "other") == combined,
        delete_paragraphs(combined, "other") == original,
        insert_paragraphs(delete_paragraphs(original, "other"), "other") == original,
    )
    pairs = [
        ("a\nb", "b\nc"),
        (None, "a"),
        ("a", None),
        (make_paragraphs(0, 3_000), "x" * 1_000_000),
    ]
    pairs.append(("One. Two! \n three。four?", " Two. \n. "))
    assert evaluate(spark, pairs, *invariants) == [(True, True, True)] * len(pairs)


def test_jaccard_estimate_approximates_paragraph_overlap(spark):
    pairs = [
        (make_paragraphs(0, 60), make_paragraphs(shift, 60 + shift))
        for shift in (0, 6, 20, 60)
    ] + [("", None), ("", "a")]
    similarities = [
        value
        for [value] in evaluate(
            spark, pairs, estimate_jaccard(fingerprint("one"), fingerprint("other"))
        )
    ]
    assert (
        similarities == pytest.approx([1, 54 / 66, 0.5, 0, 1, 0], abs=0.12)
        and similarities[0] == 1
        and min(similarities) == 0
    )


def test_jaccard_estimate_reflects_sentence_overlap_within_single_paragraph(spark):
    pairs = [
        (make_paragraphs(0, 60), make_paragraphs(shift, 60 + shift))
        for shift in (1, 20, 60)
    ]
    pairs = [
        (left.replace("\n", ". "), right.replace("\n", ". ")) for left, right in pairs
    ]
    left = fingerprint("one")
    right = fingerprint("other")
    are_equal, similarities = zip(
        *evaluate(spark, pairs, left == right, estimate_jaccard(left, right)),
        strict=True,
    )
    assert not any(are_equal) and similarities == pytest.approx(
        [59 / 61, 0.5, 0], abs=0.12
    )


def test_null_fingerprint_returns_null_and_empty_input_returns_no_rows(spark):
    columns = insert_paragraphs("one", "other"), estimate_jaccard(
        "one", fingerprint("other")
    )
    assert (
        evaluate(spark, [(None, "a")], *columns) == [(None, None)]
        and evaluate(spark, [], *columns) == []
    )
