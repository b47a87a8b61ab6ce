"""Tests for the shared operator helpers against plain Python references."""

import gc
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import builders
from tests.compare import get_physical_plan, collect_rows
from tillbook.llm import parcels
from tillbook.llm.shared_files import mounted_path, read_file, write_file
from tillbook.llm.tasks import map_slices, with_text_columns
from tillbook.llm.tokenizing import Encoder, with_token_ids
from tillbook.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    WHITESPACE_TRANSLATION,
    TokenizedTexts,
)

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
WORD_RULE_PATTERNS = {
    WHITESPACE_TRANSLATION: rb"[^ \t-\r]+",
    ALPHANUMERIC_TRANSLATION: rb"[a-z0-9\x80-\xff]+",
}


@hypothesis_settings
@given(
    st.lists(st.none() | st.text("aAÉé 1.\n\0\u00a0中"), min_size=1),
    st.sampled_from([*WORD_RULE_PATTERNS]),
)
def test_tokenization_matches_regex(texts, rule):
    tokenized = TokenizedTexts(pa.array(["left out", *texts], pa.string())[1:], rule)
    expected = [
        re.findall(WORD_RULE_PATTERNS[rule], (text or "").encode().lower())
        for text in texts
    ]
    words = tokenized.spelling(np.arange(tokenized.offsets[-1])).to_pylist()
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert words == [word.decode() for text_words in expected for word in text_words]
    assert (
        len(set(zip(words, tokenized.hashes)))
        == len(set(words))
        == len(set(tokenized.hashes))
    )


def test_word_hash_depends_on_last_byte_at_any_length():
    words = ["x" * length + suffix for length in range(200) for suffix in "y\0"]
    assert len(set(TokenizedTexts(pa.array([" ".join(words)])).hashes)) == len(words)


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(0, 2**64 - 1), st.integers(0, 300))
    )
)
def test_pack_and_unpack_round_trip_records_by_bucket(records):
    buckets, payloads = parcels.pack(*np.array(records, np.uint64).reshape(-1, 3).T)
    batch = pa.record_batch({"bucket": buckets, "parcel": payloads})
    unpacked = [
        (bucket, *record)
        for bucket, group in parcels.group_by_bucket([batch[:1], batch[1:]])
        for record in parcels.unpack(group, 2).T.tolist()
    ]
    assert sorted(unpacked) == sorted(records)


def test_write_file_overwrites_existing_file(tmp_path):
    for content in b"first attempt", b"second":
        write_file(f"file:{tmp_path}/a folder/file", content, b"!")
    assert read_file(f"{tmp_path}/a folder/file") == b"second!"
    assert [path.name for path in (tmp_path / "a folder").iterdir()] == ["file"]
    assert mounted_path("hdfs://cluster/scratch") is None


def test_invalid_utf8_reaches_udf_as_replacement_characters(spark):
    # The text is corrupted on purpose.
    df = spark.range(1).selectExpr("CAST(X'61FF62' AS STRING) AS text")
    result = with_text_columns(
        df, "text", lambda: lambda x: [x.to_pylist()], "echo string"
    )
    assert result.first().echo == "a\ufffdb"


def test_udf_is_evaluated_once_when_output_columns_are_reused(spark):
    df = spark.range(2).selectExpr("string(id) AS text", "id AS `a.b`", "id AS ECHO")
    result = with_text_columns(
        df, "text", lambda: lambda x: [x, x], "echo string, again string"
    )
    assert collect_rows(result.where("echo = '1'")) == [("1", 1, "1", "1")]
    assert get_physical_plan(result.where("echo = '1'")).count(") ArrowEvalPython") == 1


def test_splits_large_partition_into_small_arrow_batches(spark):
    df = spark.range(0, 3000, 1, 1).selectExpr("repeat(string(id % 10), 10000) AS text")

    def get_buffer_sizes(texts):
        return [[texts.get_total_buffer_size()] * len(texts)]

    def get_slice_buffer_sizes(batches):
        return (get_buffer_sizes(batch["text"]) for batch in batches)

    for transform, func in (with_text_columns, lambda: get_buffer_sizes), (
        map_slices,
        get_slice_buffer_sizes,
    ):
        spark.conf.unset(MAX_BATCH_BYTES_CONF)
        sizes = [
            size
            for (size,) in transform(df, "text", func, "n long").select("n").collect()
        ]
        assert len(sizes) == 3000 and max(sizes) < 8 << 20


def test_respects_session_batch_size_limit(spark):
    df = spark.range(1).selectExpr("'a' AS text")
    with builders.settings(spark, {MAX_BATCH_BYTES_CONF: "12345678"}):
        with_text_columns(df, "text", lambda: lambda x: [x], "echo string")
        assert spark.conf.get(MAX_BATCH_BYTES_CONF) == "12345678"


def test_workers_release_encoders_before_running_another_udf(spark, byte_vocabulary):
    df = spark.range(0, 16, 1, 16).selectExpr("string(id) AS text")
    with_token_ids(df, byte_vocabulary).collect()

    def count_live_encoders(texts):
        return [[sum(type(obj) is Encoder for obj in gc.get_objects())] * len(texts)]

    result = with_text_columns(df, "text", lambda: count_live_encoders, "alive int")
    assert {row.alive for row in result.collect()} == {0}
