"""Language identification using prediction by partial matching, or PPM (Cleary and Witten, 1984; Moffat, 1990).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest context in
which it was observed. Each longer context costs an escape, whose count is the number of distinct bytes observed
there (method C), and those bytes are excluded from the shorter contexts. Counts are fixed after training, so a
text has one exact code length per language, and the language with the shortest code is predicted.

A byte n-gram (``run`` in column and field names) is packed into an integer: a leading 1 bit, then 8 bits per byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    create_map,
    explode,
    expr,
    ifnull,
    lit,
    when,
)

from quadrille.functions.draws import RandomColumns
from quadrille.llm.frames import releasing_memory, text_slices, with_struct_fields
from quadrille.session import broadcast_model
from quadrille.sources.storage import materialize

UNDETERMINED = "und"
# This byte never occurs in UTF-8, so it is safe to use as start-of-text padding.
_START_BYTE = 0xFF
_EMPTY_NGRAM = 1
_WINDOW_BYTES = 1 << 19
_MAX_PENDING_COUNTS = 1 << 18


@dataclass(frozen=True)
class ContextTree:
    """Code lengths, in bits, for the last byte of each known n-gram and the escape from each known context."""

    runs: np.ndarray
    run_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> Self:
        """Build a tree from n-gram counts. ``ngrams`` must be sorted and include every suffix of each n-gram."""
        contexts, context_idx, escape_counts = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_idx, counts) + escape_counts
        # Exclusion scales the total of the next shorter context by the same factor for every byte, so the saving
        # is included in the escape cost. After an escape from the empty context, all unseen bytes are equally likely.
        excluded = np.bincount(
            context_idx, counts[ngrams.searchsorted(_without_first_byte(ngrams))]
        )
        scale = (
            1 - excluded / totals[contexts.searchsorted(_without_first_byte(contexts))]
        )
        scale[0] = 1 - escape_counts[0] / 256
        return cls(
            ngrams,
            np.log2(totals[context_idx] / counts),
            contexts,
            np.log2(totals / escape_counts * scale),
        )

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding ``order`` bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(order + 1, 0, -1):
            suffixes = _ngram_suffix(ngrams[pending], length)
            is_known, ngram_bits = _find(self.runs, self.run_bits, suffixes)
            bits[pending] += ngram_bits
            pending = pending[~is_known]
            bits[pending] += _find(
                self.contexts, self.escape_bits, suffixes[~is_known] >> 8
            )[1]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits by text (rows) and language (columns). N-grams are deduplicated for scoring."""
        bits = np.zeros((len(texts), len(self.trees)))
        for text_idx, ngrams in _iter_ngrams(texts, self.order):
            encoded = pc.dictionary_encode(ngrams)
            unique_ngrams = encoded.dictionary.to_numpy()
            ngram_idx = encoded.indices.to_numpy().astype(np.intp)
            starts = np.flatnonzero(np.diff(text_idx, prepend=-1))
            for lang_idx, tree in enumerate(self.trees.values()):
                ngram_bits = tree.code_lengths(unique_ngrams, self.order)
                bits[text_idx[starts], lang_idx] += np.add.reduceat(
                    ngram_bits.take(ngram_idx), starts
                )
        return bits


def fit_language_model(
    docs: DataFrame,
    *,
    order: int = 3,
    max_labelled: int = 250_000,
    max_runs: int = 16_000_000,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Fit a PPM model on labelled texts, with contexts of up to ``order`` bytes and no truncation or pruning.

    A language with more than ``max_labelled`` rows is downsampled by hash to about that many. The model is broadcast
    to every executor, so a ``ValueError`` is raised before collecting it if it would exceed ``max_runs`` n-gram counts.
    Rows with a null label or text are ignored, and duplicate rows are counted each time. Empty input produces a model
    with no languages.
    """
    if not 0 <= order <= 6:
        raise ValueError("the order must lie between 0 and 6")
    train_df = docs.select(col(label).cast("string"), text).toDF("lang", "text")
    large_langs = (
        train_df.groupBy("lang")
        .count()
        .dropna()
        .filter(col("count") > max_labelled)
        .collect()
    )
    if large_langs:
        rates = create_map(
            *(
                lit(item)
                for name, count in large_langs
                for item in (name, max_labelled / count)
            )
        )
        train_df = train_df.filter(
            RandomColumns(0, "text").unit("lesson")
            < ifnull(rates[col("lang")], lit(1.0))
        )
    counts = materialize(_count_ngrams(train_df, order))
    if (n_ngrams := counts.count()) > max_runs:
        raise ValueError(
            f"the model would have {n_ngrams} counts; lower max_labelled or the order, or raise max_runs"
        )
    table = counts.toArrow().sort_by([("lang", "ascending"), ("run", "ascending")])
    trees, start = {}, 0
    for language, size in zip(*pc.value_counts(table["lang"]).flatten(), strict=True):
        lang_counts = table.slice(start, size.as_py())
        start = start + size.as_py()
        trees[language.as_py()] = ContextTree.from_counts(
            lang_counts["run"].to_numpy(), lang_counts["n"].to_numpy()
        )
    return LanguageModel(order, trees)


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and the text's ``bits_per_byte`` in that language.

    The score is the language's posterior probability, with code lengths divided by the square root of the text
    length because neighbouring bytes are not independent evidence. Ties are broken by ascending language name.
    Null texts, texts without letters and all texts under an empty model get ``und``, a score of 0 and null
    ``bits_per_byte``. Every row is preserved and scored in full, without a shuffle, and empty input returns no rows.
    Existing columns with these names are overwritten.
    """
    unknown = expr(
        f"struct('{UNDETERMINED}' AS lang_pred, 0D AS score, double(NULL) AS bits_per_byte)"
    )
    if not model.trees:
        return with_struct_fields(docs, unknown)
    model_broadcast = broadcast_model(model)

    @arrow_udf("lang_pred string, score double, bits_per_byte double")
    def predict(texts: pa.Array) -> pa.Array:
        bits = model_broadcast.value.code_lengths(texts)
        byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy().clip(min=1)
        odds = np.exp2(
            (bits.min(axis=1, keepdims=True) - bits) / np.sqrt(byte_lengths)[:, None]
        )
        predicted_langs = pa.array(list(model_broadcast.value.trees)).take(
            bits.argmin(axis=1)
        )
        columns = [
            predicted_langs,
            1 / odds.sum(axis=1),
            bits.min(axis=1) / byte_lengths,
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "bits_per_byte"]
        )

    return with_struct_fields(
        docs, when(has_letter(text), predict(text)).otherwise(unknown)
    )


def has_letter(text: str) -> Column:
    return col(text).rlike(r"\p{L}")


def _count_ngrams(train_df: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language, returning ``lang``, ``run`` and the count ``n``.

    Tasks pre-aggregate the longest n-grams, then Spark explodes them into suffixes and sums the counts.
    """

    def merge_counts(partials: list[pa.Table]) -> list[pa.RecordBatch]:
        merged = (
            pa.concat_tables(partials)
            .group_by(["lang", "run"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return merged.rename_columns({"n_sum": "n"}).to_batches()

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for language in batch["lang"].unique():
            for _, ngrams in _iter_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], language)), order
            ):
                unique_ngrams, counts = pc.value_counts(ngrams).flatten()
                yield pa.table(
                    {
                        "lang": pa.repeat(language, len(unique_ngrams)),
                        "run": unique_ngrams,
                        "n": counts,
                    }
                )

    @releasing_memory
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for partial_counts in (
            partial_counts for batch in batches for partial_counts in count_batch(batch)
        ):
            if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                yield from merge_counts(pending)
                pending = []
            pending.append(partial_counts)
        if pending:
            yield from merge_counts(pending)

    longest_ngrams = train_df.dropna().mapInArrow(
        count_partition, "lang string, run long, n long"
    )
    suffixes = array(
        *(col("run") % 256**length + 256**length for length in range(1, order + 2))
    )
    return (
        longest_ngrams.withColumn("run", explode(suffixes))
        .groupBy("lang", "run")
        .agg(F.sum("n").alias("n"))
    )


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each byte's text index and the n-gram ending at that byte, one window of bytes at a time."""
    text_offset = 0
    padding = bytes([_START_BYTE]) * order
    for chunk in text_slices(texts, _WINDOW_BYTES * 7 // 8):
        padded = [
            padding + (text or b"")
            for text in chunk.cast(pa.large_binary()).to_pylist()
        ]
        data = np.frombuffer(b"".join(padded), np.uint8)
        text_idx = np.arange(
            text_offset, text_offset + len(chunk), dtype=np.int32
        ).repeat(list(map(len, padded)))
        text_offset += len(chunk)
        for start in range(order, len(data), _WINDOW_BYTES):
            end = min(start + _WINDOW_BYTES, len(data))
            ngrams = np.full(end - start, _EMPTY_NGRAM)
            for lag in range(order, -1, -1):
                ngrams <<= 8
                ngrams |= data[start - lag : end - lag]
            is_text = data[start:end] != _START_BYTE
            yield text_idx[start:end][is_text], ngrams[is_text]


def _ngram_suffix(ngrams: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    return ngrams & (256**length - 1) | 256**length


def _without_first_byte(ngrams: np.ndarray) -> np.ndarray:
    return _ngram_suffix(
        ngrams, np.maximum((np.frexp(ngrams)[1].astype(np.int64) - 1) // 8 - 1, 0)
    )


def _find(
    keys: np.ndarray, values: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``lookup_keys`` in the sorted ``keys``. Return a presence mask and the values, with zero if missing."""
    indices = keys.searchsorted(lookup_keys).clip(max=len(keys) - 1)
    is_present = keys[indices] == lookup_keys
    return is_present, values[indices] * is_present
