"""Fingerprint documents as multisets of paragraphs, using native Spark expressions.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of these vectors with every lane taken
modulo a power of two (Bellare and Micciancio, 1997). Fingerprints are therefore independent of paragraph order
and can be updated incrementally: inserting or deleting a paragraph does not require reading the others.

The vector has two parts. Sixteen 32-bit lanes hold the paragraph's SHA-512 and are used to test equality; they
guard against accidental collisions, but not adversarial ones. Each sentence also adds +1 or -1 to each of 128
16-bit lanes. This sketch approximately preserves inner products (Alon et al., 1999), so it estimates the overlap
between two documents, even within edited paragraphs.

A paragraph is a non-empty line. Null text is treated as empty and has an all-zero fingerprint. All functions are
row-wise and accept text of any length, so duplicate rows get the same result, other columns are ignored, and
empty input gives empty output. Null fingerprints propagate as null.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    call_function,
    concat,
    conv,
    encode,
    flatten,
    greatest,
    ifnull,
    isnotnull,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    sha2,
    shiftright,
    size,
    split,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from quadrille.llm.frames import let

_HASH_LANES, _HASH_DIGITS = 16, 8
_SIGN_LANES, _SIGN_DIGITS = 128, 4
FINGERPRINT_DIGITS = _HASH_LANES * _HASH_DIGITS + _SIGN_LANES * _SIGN_DIGITS
# Sentences never span a line break, which keeps a paragraph's vector independent of its neighbours.
_SENTENCE_BREAK = r"[.!?] +|[\n。]"
_HALF_WORD_BITS = 32


def fingerprint(text: Column | str) -> Column:
    """Return the fingerprint of ``text`` as a lowercase hex string."""
    paragraphs, sentences = (
        array_remove(split(ifnull(text, lit("")), separator), "")
        for separator in ("\n", _SENTENCE_BREAK)
    )
    digests = transform(
        paragraphs, lambda paragraph: sha2(paragraph, 512).cast("binary")
    )
    hashes = transform(sentences, lambda sentence: xxhash64(sentence))
    return _write(concat(let(digests, _sum_digests), let(hashes, _sum_signs)))


def insert_paragraphs(base_fp: Column | str, text: Column | str) -> Column:
    """Return the fingerprint ``base_fp`` with the paragraphs of ``text`` added."""
    return _write(
        zip_with(
            _decode_lanes(base_fp),
            _decode_lanes(fingerprint(text)),
            lambda lane, delta: lane + delta,
        )
    )


def delete_paragraphs(base_fp: Column | str, text: Column | str) -> Column:
    """Return the fingerprint ``base_fp`` with the paragraphs of ``text`` removed."""
    return _write(
        zip_with(
            _decode_lanes(base_fp),
            _decode_lanes(fingerprint(text)),
            lambda lane, delta: lane - delta,
        )
    )


def estimate_jaccard(left_fp: Column | str, right_fp: Column | str) -> Column:
    """Estimate the sentence-level Jaccard similarity (0 to 1) of two documents from their fingerprints.

    Equal fingerprints give exactly 1. Otherwise the standard error is about 0.05.
    """

    def tanimoto(pairs: Column) -> Column:
        dot_product = _array_sum(pairs, lambda pair: pair[0] * pair[1])
        squared_distance = _array_sum(
            pairs, lambda pair: (pair[0] - pair[1]) * (pair[0] - pair[1])
        )
        return greatest(
            ifnull(try_divide(dot_product, dot_product + squared_distance), lit(1.0)),
            lit(0.0),
        )

    pairs = zip_with(
        _decode_sign_sums(left_fp),
        _decode_sign_sums(right_fp),
        lambda left, right: array(left, right),
    )
    return when(isnotnull(left_fp) & isnotnull(right_fp), let(pairs, tanimoto))


def _sum_digests(digests: Column) -> Column:
    return _transform_range(
        _HASH_LANES,
        lambda lane: _array_sum(
            digests, lambda digest: _read(digest, lane * _HASH_DIGITS, _HASH_DIGITS)
        ),
    )


def _sum_signs(hashes: Column) -> Column:
    """Sum the signs per lane, using one hash bit per sign. Each addition counts a bit in both halves of a 64-bit word."""

    def count_set_bits(words: Column) -> Column:
        def count_bit_pair(bit: Column) -> Column:
            return _array_sum(
                words,
                lambda word: call_function("shiftright", word, bit).bitwiseAND(
                    2**_HALF_WORD_BITS + 1
                ),
            )

        counts = _transform_range(_HALF_WORD_BITS, count_bit_pair)
        return flatten(
            transform(
                counts,
                lambda packed: array(
                    packed % 2**_HALF_WORD_BITS, shiftright(packed, _HALF_WORD_BITS)
                ),
            )
        )

    word_arrays = (
        transform(hashes, lambda hash_value: xxhash64(lit(seed), hash_value))
        for seed in range(_SIGN_LANES // 64)
    )
    return transform(
        concat(*(let(words, count_set_bits) for words in word_arrays)),
        lambda count: 2 * count - size(hashes),
    )


def _transform_range(count: int, func: Callable[[Column], Column]) -> Column:
    return transform(sequence(lit(0), lit(count - 1)), func)


def _array_sum(items: Column, func: Callable[[Column], Column]) -> Column:
    return aggregate(items, lit(0).cast("long"), lambda acc, item: acc + func(item))


def _read(hex_bytes: Column, offset: Column, width: int) -> Column:
    """Parse ``width`` hex digits at ``offset`` as a long. The input is binary so it can be sliced in constant time."""
    return conv(substring(hex_bytes, offset + 1, width).cast("string"), 16, 10).cast(
        "long"
    )


def _decode_sign_sums(fingerprint_hex: Column | str) -> Column:
    sign_bit = 16**_SIGN_DIGITS // 2
    offset = _HASH_LANES * _HASH_DIGITS

    def decode(hex_bytes: Column) -> Column:
        unsigned = _transform_range(
            _SIGN_LANES,
            lambda lane: _read(hex_bytes, offset + lane * _SIGN_DIGITS, _SIGN_DIGITS),
        )
        return transform(unsigned, lambda value: value.bitwiseXOR(sign_bit) - sign_bit)

    return let(encode(fingerprint_hex, "UTF-8"), decode)


def _decode_lanes(fingerprint_hex: Column | str) -> Column:
    def decode(hex_bytes: Column) -> Column:
        hashes = _transform_range(
            _HASH_LANES,
            lambda lane: _read(hex_bytes, lane * _HASH_DIGITS, _HASH_DIGITS),
        )
        return when(
            isnotnull(hex_bytes),
            concat(hashes, _decode_sign_sums(hex_bytes.cast("string"))),
        )

    return let(encode(fingerprint_hex, "UTF-8"), decode)


def _write(lanes: Column) -> Column:
    """Encode lanes as hex, keeping each lane's low-order two's complement digits (the lane modulo its power of two)."""

    def encode_lane(value: Column, lane: Column) -> Column:
        hash_hex, sign_hex = (
            lpad(F.hex(pmod(value, 16**width)), width, "0")
            for width in (_HASH_DIGITS, _SIGN_DIGITS)
        )
        return when(lane < _HASH_LANES, hash_hex).otherwise(sign_hex)

    return lower(array_join(transform(lanes, encode_lane), ""))
