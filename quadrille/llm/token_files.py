"""Parquet storage for tokenized documents, supporting token range reads and metadata-only reads.

Documents are sorted by key and range-partitioned into shards, one file each. Each row holds the token ids as a
dictionary- or delta-encoded list column, along with their token range within the shard. An index with one row per
shard records the shard's offset in the global token stream, so write tasks need no coordination.

Reads are pruned at three levels: shards by the index, row groups by their statistics, and pages by the page
indexes. Because keys and offsets ascend within a file, each level selects one contiguous range.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from quadrille.llm.frames import BATCH_BYTES, broadcast_if_small, text_slices
from quadrille.llm.tokens import ID_TYPE, create_encoder
from quadrille.operators.ordering import counter_block, with_running_aggregate
from quadrille.session import broadcast_model, get_parallelism

_ROW_SCHEMA = "doc_id long, shard_start long, shard_end long, ids array<int>"
_INDEX_SCHEMA = (
    "shard int, first_id long, last_id long, documents long, tokens long, offset long"
)
_IDS_COLUMN_PATH = "ids.list.element"
# Parquet v2 falls back to delta encoding for integers when dictionary encoding is disabled.
_USES_DICTIONARY = {"dictionary": True, "delta": False}


@dataclass(frozen=True)
class Layout:
    """Parquet encoding and size settings. A row group or page ends with the first document that takes it over its limit.

    Dictionary encoding suits natural text, whose ids are irregular; delta encoding suits ids that mostly increase or repeat.
    ``shard_text_bytes`` is an upper bound on the average amount of text encoded per task.
    """

    encoding: str = "dictionary"
    shard_text_bytes: int = 256 << 20
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_documents: int = 256

    def writer_options(self) -> dict[str, object]:
        if self.encoding not in _USES_DICTIONARY:
            raise ValueError(
                f"the encoding must be one of {', '.join(_USES_DICTIONARY)}"
            )
        return {
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            f"parquet.enable.dictionary#{_IDS_COLUMN_PATH}": _USES_DICTIONARY[
                self.encoding
            ],
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            # Check sizes after every row: document lengths vary too much for the writer to estimate an interval.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 1,
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a directory written by :func:`write_token_files`."""

    spark: SparkSession
    folder: str

    def shards(self) -> DataFrame:
        """Read the index: each shard's key range, ``documents`` and ``tokens`` counts, and global token ``offset``."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(
            f"{self.folder}/index.parquet"
        )

    def documents(self) -> DataFrame:
        """Read all documents as ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``.

        Column pruning skips the token data unless ``ids`` is selected.
        """
        return _with_global_offsets(self._rows(), broadcast_if_small(self.shards()))

    def documents_between(self, first_id: int, last_id: int) -> DataFrame:
        """Return the :meth:`documents` with keys in ``[first_id, last_id]``, reading only their pages."""
        shards = self.shards().filter(
            (col("last_id") >= first_id) & (col("first_id") <= last_id)
        )
        [[first, last]] = shards.agg(F.min("shard"), F.max("shard")).collect()
        in_range = col("shard").between(first, last) & col("doc_id").between(
            first_id, last_id
        )
        return _with_global_offsets(
            self._rows().filter(in_range), broadcast_if_small(shards)
        )

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return the :meth:`documents` that overlap the global token range ``[start, stop)``, trimmed to that range."""
        shards = self.shards().filter(
            f"offset + tokens > {start:d} AND offset < {stop:d} AND {start < stop}"
        )
        [[first, last]] = shards.agg(
            *(agg_fn(struct("shard", "offset")) for agg_fn in (F.min, F.max))
        ).collect()
        if first is None:
            return self.documents().limit(0)
        shard, rows = col("shard"), self._rows()
        after_start = col("shard_end") > start - first.offset
        before_stop = col("shard_start") < stop - last.offset
        if first == last:
            rows = rows.filter((shard == first.shard) & after_start & before_stop)
        else:
            # Scan the boundary shards separately so each has a simple predicate to push down to the page indexes.
            interior_rows = rows.filter((shard > first.shard) & (shard < last.shard))
            rows = rows.filter((shard == first.shard) & after_start).union(
                rows.filter((shard == last.shard) & before_stop)
            )
            rows = rows.union(interior_rows)
        slice_start = greatest("start", lit(start))
        slice_end = least(expr("start + n_tokens"), lit(stop))
        ids = F.slice(
            "ids",
            (slice_start - col("start") + 1).cast("int"),
            (slice_end - slice_start).cast("int"),
        )
        docs = _with_global_offsets(rows, broadcast_if_small(shards))
        return docs.withColumns(
            {"start": slice_start, "n_tokens": slice_end - slice_start, "ids": ids}
        )

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(f"{_ROW_SCHEMA}, shard int").parquet(
            f"{self.folder}/tokens.parquet"
        )


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    vocabulary_file: str,
    *,
    end_id: int,
    layout: Layout | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> TokenFiles:
    """Tokenize each text in full, append ``end_id``, and write the ids in ascending order of the integer ``key``.

    ``vocabulary_file`` is a local ``tokenizers`` file. The write fails if ``output_dir`` already contains token
    files. The texts are shuffled once, and the token ids are written without another shuffle.

    Null or empty texts produce only ``end_id``, and long texts are not split. Every row is written: null keys sort
    first, and duplicate keys are ordered by a hash of their text. An empty input produces files with no
    documents. Other columns are ignored.
    """
    spark = docs.sparkSession
    layout = layout or Layout()
    options = layout.writer_options()
    # Workers reuse a broadcast across tasks, which preserves the encoder's word cache.
    encoder = broadcast_model(create_encoder(Tokenizer.from_file(vocabulary_file)))
    end_id_bytes = np.array(end_id, ID_TYPE).tobytes()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            keys = batch["doc_id"]
            for texts in text_slices(batch["text"], BATCH_BYTES):
                encoded = [ids + end_id_bytes for ids in encoder.value.encode(texts)]
                offsets = np.cumsum([0, *map(len, encoded)]) // ID_TYPE.itemsize
                ids = pa.ListArray.from_arrays(
                    offsets, np.frombuffer(b"".join(encoded), "<i4")
                )
                columns = [
                    keys[: len(texts)],
                    tokens_written + offsets[:-1],
                    tokens_written + offsets[1:],
                    ids,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "shard_start", "shard_end", "ids"]
                )
                keys = keys[len(texts) :]
                tokens_written = tokens_written + offsets[-1]

    texts = docs.select(
        col(key).cast("long").alias("doc_id"), col(text).cast("string").alias("text")
    )
    [[total_bytes]] = texts.agg(zeroifnull(F.sum(octet_length("text")))).collect()
    sort_keys = "doc_id", xxhash64("text")
    partitioned = texts.repartitionByRange(
        max(get_parallelism(spark), math.ceil(total_bytes / layout.shard_text_bytes)),
        *sort_keys,
    )
    rows = (
        partitioned.sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_partition, _ROW_SCHEMA)
        .withColumn("shard", spark_partition_id())
    )
    rows.write.options(**options).parquet(f"{output_dir}/tokens.parquet")

    files = TokenFiles(spark, output_dir)
    shards = (
        files._rows()
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            count("*").alias("documents"),
            F.max("shard_end").alias("tokens"),
        )
    )
    index = with_running_aggregate(
        shards,
        [],
        counter_block("shard"),
        ["shard"],
        fold=F.sum,
        value=col("tokens"),
        name="offset",
    )
    index.withColumn("offset", expr("offset - tokens")).write.parquet(
        f"{output_dir}/index.parquet"
    )
    return files


def ids_checksum(ids: Column | str) -> Column:
    """Compute the CRC-32 of each list of ids, serialized as little-endian unsigned 32-bit integers."""

    def checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype(ID_TYPE)
        return pa.array(
            [
                zlib.crc32(values[start:end])
                for start, end in pairwise(id_lists.offsets.to_pylist())
            ],
            "int64",
        )

    return arrow_udf(checksums, "long")(ids)


def _with_global_offsets(rows: DataFrame, shards: DataFrame) -> DataFrame:
    joined = rows.join(shards, "shard")
    return joined.selectExpr(
        "doc_id",
        "offset + shard_start AS start",
        "shard_end - shard_start AS n_tokens",
        "ids",
    )
