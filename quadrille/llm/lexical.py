"""Exact BM25 search using the Best Position Algorithm (Akbarinia, Pacitti and Valduriez, 2007).

The inverted index is sharded by document, and each shard is built in the task that reads its texts. This avoids
shuffling postings and bounds every posting list by the shard size. Within a shard, each term's posting list is
sorted by descending impact, the query-independent part of a document's score.

A query scans its posting lists from just after their *best positions* and looks up each document it finds in all
its other lists. These random accesses mark later positions in those lists as seen. A list's best position is the end
of its contiguous prefix of seen positions, so it can skip ahead of the scan, and no position is visited twice. The
impacts at the best positions give an upper bound on the score of any unseen document. The search stops when that
bound is strictly below the k-th score, so no tie is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    floor,
    inline,
    lit,
    log,
    octet_length,
    struct,
    zeroifnull,
)

from quadrille.llm.frames import to_byte_buffer, from_byte_buffer
from quadrille.llm.query_blocks import BLOCK_BYTES, TopKHits, search_in_blocks
from quadrille.operators.records import salted_join, filter_by_keys
from quadrille.sources.storage import materialize

# Terms consist of ASCII letters, digits and non-ASCII bytes. This table lowercases A-Z and maps separators to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
# BM25's length normalisation b = 0.25, in hundredths, and its saturation k1 = 1.2, in tenths.
_B_PERCENT, _K1_TENTHS = 25, 12
# Impacts are below one million, and a row index or list position within a shard fits in 16 bits.
_IMPACT_BITS, _ROW_BITS = 20, 16
_ROW_MASK = (1 << _ROW_BITS) - 1
_SHARD_SCHEMA = (
    "terms array<string>, counts array<int>, ids binary, rows binary, impacts binary"
)
_PACKED_DTYPES = {"ids": "<i8", "rows": "<u2", "impacts": "<u4"}
_FIRST_STRIDE = 8


def index_documents(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shard_bytes: int = 12 << 20,
) -> DataFrame:
    """Build an inverted index of all terms in all texts, with one row per shard of about ``shard_bytes`` of text.

    Given N documents with at least one term, L terms in total and n in a document, a term with frequency tf in that
    document has impact ``1e9 * tf div (1000 * tf + 12 * m)``, where ``m = 75 + 25 * n * N div L``.

    Null and empty texts have no terms, and rows with a null key are dropped. Rows with duplicate keys are indexed as
    separate documents. A text larger than a shard is indexed in full. Empty input produces an empty index, and other
    columns are ignored.
    """
    texts = docs.select(
        col(key).cast("long").alias("id"), col(text).cast("string").alias("text")
    )
    texts = texts.filter("id IS NOT NULL AND text IS NOT NULL")
    doc_lengths = texts.select(arrow_udf(_count_terms, "long")("text").alias("n"))
    [[n_docs, total_terms]] = doc_lengths.agg(
        expr("count_if(n > 0)"), zeroifnull(F.sum("n"))
    ).collect()

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _group_into_shards(batches, shard_bytes):
            yield from _build_shard(
                rows["id"].to_numpy(),
                rows["text"].combine_chunks(),
                n_docs,
                total_terms,
            )

    return materialize(texts.mapInArrow(build_shards, _SHARD_SCHEMA))


def search_documents(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    key: str = "query_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each query's top ``k`` documents scoring above 0, as ``key``, 1-based ``rank``, ``doc_id`` and ``score``.

    The score is the sum of weight times impact over the query's terms, including repeats. A term with document
    frequency df has weight ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``. Ties are broken by ascending ``doc_id``.

    Queries with no terms or a null key return no hits, and long queries are not truncated. Queries are deduplicated
    by key, keeping the lexicographically smallest text. An empty index or query table returns no rows. Other columns
    are ignored.
    """
    deduped = queries.groupBy(col(key).cast("long").alias("id")).agg(
        F.min(col(text).cast("string")).alias("text")
    )
    term = explode(arrow_udf(_tokenize, "array<string>")("text")).alias("term")
    query_tf = materialize(
        deduped.filter("id IS NOT NULL")
        .select("id", term)
        .groupBy("id", "term")
        .count()
    )

    [[n_docs]] = index.agg(zeroifnull(F.sum(expr("length(ids) div 8")))).collect()
    shard_terms = index.select(
        inline(arrays_zip("terms", "counts")).alias("term", "df")
    )
    doc_freqs = (
        filter_by_keys(shard_terms, query_tf.select("term"), spread_by="df")
        .groupBy("term")
        .agg(F.sum("df").alias("df"))
    )
    weight = floor(1000 * log(lit(2 * n_docs + 2) / (2 * col("df") + 1))) * col("count")
    weighted = salted_join(
        query_tf, doc_freqs, ["term"], spread_by="id", how="inner"
    ).withColumn("weight", weight)
    grouped = (
        weighted.filter("weight > 0")
        .groupBy("id")
        .agg(collect_list(struct("term", "weight")).alias("terms"))
    )

    size = aggregate(
        "terms",
        lit(0).cast("long"),
        lambda acc, entry: acc + octet_length(entry.term) + 12,
    )
    hits = search_in_blocks(
        index, grouped, _search_shard, k, query_bytes=size, block_bytes=block_bytes
    )
    return hits.toDF(key, "rank", "doc_id", "score")


@dataclass(frozen=True)
class ImpactLists:
    """A subset of a shard's posting lists, concatenated. List ``n`` spans ``bounds[n]`` to ``bounds[n + 1]``.

    ``directory`` is a sorted array for random access. Each entry packs a posting's list index, row index and position
    in the list into one integer.
    """

    ids: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    impacts: np.ndarray
    directory: np.ndarray

    def search(
        self, list_ids: np.ndarray, weights: np.ndarray, leaders: TopKHits
    ) -> np.ndarray:
        """Offer every top-k candidate to ``leaders`` and return the final best position of each posting list."""
        starts = self.bounds[list_ids]
        lengths = self.bounds[list_ids + 1] - self.bounds[list_ids]
        # Each list's seen flags end with a sentinel that is never set, so the seen prefix stops at the list boundary.
        flag_offsets = (lengths + 1).cumsum() - lengths - 1
        is_seen = np.zeros(lengths.sum() + len(list_ids), bool)
        best_positions = np.zeros(len(list_ids), np.int64)
        stride = _FIRST_STRIDE
        while True:
            (active,) = np.nonzero(best_positions < lengths)
            upper_bound = (
                weights[active]
                @ self.impacts[
                    starts[active] + np.maximum(best_positions[active] - 1, 0)
                ]
            )
            if upper_bound < max(leaders.threshold, 1):
                return best_positions
            next_positions = np.minimum(
                best_positions[active, None] + np.arange(stride),
                lengths[active, None] - 1,
            )
            is_new = ~is_seen[flag_offsets[active, None] + next_positions]
            rows = np.flatnonzero(
                np.bincount(self.rows[(starts[active, None] + next_positions)[is_new]])
            )

            # Exhausted lists contain only seen documents, so look up new documents in the active lists only.
            list_idx, row_idx, positions = self._find(list_ids[active], rows)
            list_idx = active[list_idx]
            is_seen[flag_offsets[list_idx] + positions] = True
            scores = np.zeros(len(rows), np.int64)
            np.add.at(
                scores,
                row_idx,
                weights[list_idx] * self.impacts[starts[list_idx] + positions],
            )
            leaders.offer(self.ids[rows[scores > 0]], scores[scores > 0])

            seen_flags = is_seen.tobytes()
            best_positions[active] = [
                seen_flags.find(0, offset) - offset
                for offset in flag_offsets[active].tolist()
            ]
            stride += stride // 2

    def _find(
        self, list_ids: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each matching posting's index into ``list_ids``, index into ``rows`` and position in its list."""
        lookup_keys = (list_ids[:, None] << _ROW_BITS) | rows
        entries = self.directory.take(
            self.directory.searchsorted(lookup_keys << _ROW_BITS), mode="clip"
        )
        is_match = entries >> _ROW_BITS == lookup_keys
        return *np.nonzero(is_match), entries[is_match] & _ROW_MASK


def load_impact_lists(shard: pa.StructScalar, terms: pa.Array) -> ImpactLists:
    """Load the shard's posting lists for the given distinct terms, in order. Missing terms get empty lists."""
    ids, rows, impacts = (
        np.frombuffer(shard[name].as_buffer(), dtype)
        for name, dtype in _PACKED_DTYPES.items()
    )
    counts = shard["counts"].values.to_numpy()
    # Shard terms that were not requested all map to one extra slot at the end.
    term_ids = pc.index_in(shard["terms"].values, terms).fill_null(-1).to_numpy()
    stored_starts, lengths = np.zeros((2, len(terms) + 1), np.int64)
    stored_starts[term_ids], lengths[term_ids] = counts.cumsum() - counts, counts
    bounds = np.concatenate([[0], lengths[:-1].cumsum()])
    list_ids = np.arange(len(terms)).repeat(lengths[:-1])
    positions = np.arange(bounds[-1]) - bounds[list_ids]
    posting_idx = stored_starts[list_ids] + positions
    directory = np.sort(
        ((list_ids << _ROW_BITS | rows[posting_idx]) << _ROW_BITS) | positions
    )
    return ImpactLists(ids, bounds, rows[posting_idx], impacts[posting_idx], directory)


def _search_shard(
    shard: pa.StructScalar, queries: pa.Table, leaders: list[TopKHits]
) -> None:
    query_terms = queries["terms"].combine_chunks()
    terms = query_terms.values.field("term").dictionary_encode()
    weights = query_terms.values.field("weight").to_numpy()
    postings = load_impact_lists(shard, terms.dictionary)
    list_ids = terms.indices.to_numpy()
    offsets = query_terms.offsets.to_pylist()
    for top_k, start, end in zip(leaders, offsets, offsets[1:], strict=False):
        postings.search(list_ids[start:end].astype(np.int64), weights[start:end], top_k)


def _tokenize(texts: pa.Array) -> pa.Array:
    content, offsets = to_byte_buffer(texts)
    normalized = content.translate(_NORMALIZATION_TABLE)
    is_start, is_term_byte = _term_masks(normalized, offsets)
    starts = np.flatnonzero(is_start[is_term_byte])
    term_bytes = normalized.translate(None, b" ")
    terms = from_byte_buffer(
        term_bytes, np.append(starts, len(term_bytes)), pa.string()
    )
    return pa.ListArray.from_arrays(
        np.flatnonzero(is_start).searchsorted(offsets), terms
    )


def _count_terms(texts: pa.Array) -> pa.Array:
    content, offsets = to_byte_buffer(texts)
    is_start, _ = _term_masks(content.translate(_NORMALIZATION_TABLE), offsets)
    return pa.array(np.diff(np.flatnonzero(is_start).searchsorted(offsets)))


def _term_masks(
    normalized: bytes, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks of the bytes that start a term and the bytes that are part of a term."""
    is_term_byte = np.frombuffer(normalized, np.uint8) != ord(" ")
    follows_boundary = np.concatenate([[True], ~is_term_byte])
    follows_boundary[offsets] = True
    return is_term_byte & follows_boundary[:-1], is_term_byte


def _group_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Regroup batches into shards. Short texts are counted at a minimum size to cap the number of rows per shard."""
    min_row_bytes = shard_bytes // _ROW_MASK + 1
    buffered = []
    remaining_bytes = shard_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.maximum(
                pc.binary_length(batch["text"]).to_numpy(), min_row_bytes
            ).cumsum()
            n_rows = min(cumulative_bytes.searchsorted(remaining_bytes) + 1, len(batch))
            buffered.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining_bytes = [], shard_bytes
    if buffered:
        yield pa.Table.from_batches(buffered)


def _build_shard(
    ids: np.ndarray, texts: pa.Array, n_docs: int, total_terms: int
) -> Iterator[pa.RecordBatch]:
    """Yield the index shard for the given texts, or nothing if they contain no terms."""
    terms = _tokenize(texts)
    doc_lengths = terms.value_lengths().to_numpy()
    ids, doc_lengths = ids[doc_lengths > 0], doc_lengths[doc_lengths > 0]
    if not len(ids):
        return
    encoded = terms.values.dictionary_encode()
    occurrences = encoded.indices.to_numpy().astype(np.int64) << _ROW_BITS | np.arange(
        len(ids)
    ).repeat(doc_lengths)
    postings, tf = np.unique(occurrences, return_counts=True)
    rows = postings & _ROW_MASK
    term_ids = postings >> _ROW_BITS
    # Use Python integers, since n * N may overflow 64 bits.
    norms = np.array(
        [
            100 - _B_PERCENT + _B_PERCENT * n * n_docs // total_terms
            for n in doc_lengths.tolist()
        ]
    )
    impacts = 1_000_000_000 * tf // (1000 * tf + _K1_TENTHS * norms[rows])

    max_impact = (1 << _IMPACT_BITS) - 1
    sorted_keys = np.sort(
        (term_ids << _IMPACT_BITS | (max_impact - impacts)) << _ROW_BITS | rows
    )
    list_cols = {
        "terms": pa.ListArray.from_arrays(
            [0, len(encoded.dictionary)], encoded.dictionary
        ),
        "counts": [np.bincount(term_ids).astype(np.int32)],
    }
    packed = {
        "ids": ids,
        "rows": sorted_keys & _ROW_MASK,
        "impacts": max_impact - (sorted_keys >> _ROW_BITS & max_impact),
    }
    yield pa.record_batch(
        list_cols
        | {
            name: [packed[name].astype(dtype).tobytes()]
            for name, dtype in _PACKED_DTYPES.items()
        }
    )
