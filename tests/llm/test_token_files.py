import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from quadrille.llm import jobs
from quadrille.llm.token_files import Layout, TokenFiles, write_token_files
from quadrille.llm.tokens import ID_TYPE, ByteLevelEncoder, create_encoder
from tests.support import make_df, physical_plan, read_arrow_table, to_sorted_tuples

SCHEMA = "doc_id bigint, text string"
SMALL_FILE_OPTIONS = {
    "row_group_bytes": 20_000,
    "page_bytes": 2_000,
    "page_documents": 8,
}
FRAGMENTS = [
    *"abZ19 .'\n\t\x00\x1c\x85\u00a0\u2003\u3000é中—🙂",
    "  ",
    "'s",
    "'ll",
    "re",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.default_vocabulary_path(jobs.BYTE_VOCABULARY_FILE)


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return create_encoder(Tokenizer.from_file(vocabulary))


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(0)
    return [
        " ".join(map(str, rng.integers(0, 900, rng.integers(0, 200))))
        for _ in range(4_000)
    ]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def written(request, spark, tmp_path_factory, texts, vocabulary):
    output_dir = tmp_path_factory.mktemp(request.param)
    docs_df = make_df(spark, list(enumerate(texts))[::-1], SCHEMA)
    write_token_files(
        docs_df,
        str(output_dir),
        vocabulary,
        end_id=0,
        layout=Layout(request.param, **SMALL_FILE_OPTIONS),
    )
    return output_dir


def max_rows_scanned(df):
    """Execute the query and return the maximum number of rows decoded by any of its Parquet scans."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    max_rows = 0
    while stack:
        node = stack.pop()
        if node.nodeName().startswith("Scan parquet"):
            max_rows = max(max_rows, node.metrics().apply("numOutputRows").value())
        children = node.children()
        stack += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
    return max_rows


@settings(max_examples=300, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join)
        | strategies.none()
    )
)
def test_byte_level_encoder_matches_full_text_tokenization(encoder, plain_ids, samples):
    assert isinstance(encoder, ByteLevelEncoder)
    encoded = encoder.encode(pa.array(["skipped", *samples], pa.string())[1:])
    assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded] == list(
        map(plain_ids, samples)
    )


def test_byte_level_encoder_rejects_other_tokenizer_types():
    assert not ByteLevelEncoder.suits(
        Tokenizer.from_file(jobs.default_vocabulary_path())
    )


def test_parquet_output_is_sorted_and_uses_requested_layout(written, texts, plain_ids):
    files = [
        pq.ParquetFile(path)
        for path in sorted(written.glob("tokens.parquet/*.parquet"))
    ]
    actual = [ids for file in files for ids in file.read()["ids"].to_pylist()]
    assert actual == [[*plain_ids(text), 0] for text in texts]
    row_groups = [
        file.metadata.row_group(i) for file in files for i in range(file.num_row_groups)
    ]
    assert len(row_groups) > len(files) > 1
    assert (
        max(group.total_byte_size for group in row_groups)
        < 2 * SMALL_FILE_OPTIONS["row_group_bytes"]
    )
    encoding = (
        "RLE_DICTIONARY"
        if written.name.startswith("dictionary")
        else "DELTA_BINARY_PACKED"
    )
    for key_column, ids_column in (
        (group.column(0), group.column(3)) for group in row_groups
    ):
        assert (
            encoding in ids_column.encodings
            and "DELTA_BINARY_PACKED" in key_column.encodings
        )
        assert key_column.has_column_index and ids_column.has_offset_index


def test_selective_reads_decode_only_a_few_pages(spark, written, texts, plain_ids):
    files = TokenFiles(spark, str(written))
    range_df = files.documents_between(1_234, 1_236)
    assert to_sorted_tuples(range_df.select("doc_id", "ids")) == [
        (n, [*plain_ids(texts[n]), 0]) for n in range(1_234, 1_237)
    ]
    assert (
        0 < max_rows_scanned(range_df) <= 16
        and 0 < max_rows_scanned(files.tokens_between(77_000, 77_100)) <= 16
    )
    assert "ids" not in physical_plan(files.documents().drop("ids"))
    assert files.documents_between(5_000, 6_000).isEmpty()


def test_reads_arbitrary_token_ranges(spark, written, texts, plain_ids):
    stream = [token for text in texts for token in [*plain_ids(text), 0]]
    for start, stop in [
        (0, 1),
        (30_001, 250_000),
        (len(stream) - 5, 10**12),
        (9, 9),
        (10**12, 10**13),
    ]:
        pieces = sorted(
            TokenFiles(spark, str(written)).tokens_between(start, stop).collect()
        )
        assert [token for piece in pieces for token in piece.ids] == stream[start:stop]
        assert all(
            piece.ids == stream[piece.start : piece.start + piece.n_tokens] != []
            for piece in pieces
        )


def test_handles_edge_case_rows(spark, tmp_path, vocabulary, plain_ids):
    rows = [
        (None, "no key"),
        (-1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (3, "tied"),
        (9, "long, " * 200_000),
    ]
    docs_df = make_df(
        spark,
        [(*row, 0, 0) for row in rows],
        "id bigint, body string, doc_id int, shard int",
    )

    def write_and_read(df, name):
        return write_token_files(
            df, str(tmp_path / name), vocabulary, end_id=7, key="id", text="body"
        ).documents()

    actual = write_and_read(docs_df, "odd").orderBy("start").collect()
    assert [row.doc_id for row in actual] == [key for key, _ in rows]
    assert sorted(row.ids for row in actual) == sorted(
        [*plain_ids(text), 7] for _, text in rows
    )
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(row.ids) for row in actual)
    )
    assert (
        write_and_read(docs_df.repartition(3), "again").orderBy("start").collect()
        == actual
    )
    assert write_and_read(docs_df.limit(0), "empty").isEmpty()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_and_read(docs_df, "odd")


def test_tokenized_documents_job_matches_reference_tokenizer(
    spark, data_dir, plain_ids
):
    expected, start = [], 0
    for doc in read_arrow_table(data_dir, "documents").sort_by("doc_id").to_pylist():
        ids = np.array([*plain_ids(doc["text"]), 0], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(to_sorted_tuples(jobs.tokenized_documents(spark, data_dir))) == expected
    )
