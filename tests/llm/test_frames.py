from quadrille.llm.frames import MAX_BROADCAST_BYTES, is_small, estimate_table_bytes
from tests.support import make_df


def test_estimates_table_size_from_field_count_and_lengths(spark):
    df = make_df(
        spark,
        [(1, "é", b"\xff\x00\x01"), (None, None, None)],
        "id bigint, `a.b` string, digest binary",
    )
    assert estimate_table_bytes(df) == 2 * 32 + 2 + 3
    assert estimate_table_bytes(df.limit(0)) == 0


def test_wide_rows_exceed_broadcast_threshold(spark):
    wide_df = spark.range(64).selectExpr(
        "id", f"repeat(string(id % 10), {MAX_BROADCAST_BYTES // 64}) AS name"
    )
    assert is_small(wide_df.select("id")) and not is_small(wide_df)
