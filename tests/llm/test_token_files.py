"""Exact round-trip tests for tokenization and token files against the tokenizers library."""

import itertools
import json
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents, prose, token_ids, with_conflicting_columns
from tillbook.llm import queries, stream_vbyte
from tillbook.llm.token_files import read_token_files, write_token_files
from tillbook.llm.tokenizing import Encoder, Vocabulary

EDGE_CASE_CHARS = [
    *" \n\t\r\0\x1f\x85\xa0\u1680\u2003\u2028\u205f\u3000\u0301'.,1aAÉΣß中\U0001f600",
    "  ",
]
EDGE_CASE_CHARS += [
    "'s",
    " the",
    "<|endoftext|>",
    "<|startoftext|>",
    "w" * 22,
    "!?" * 11,
]


def assert_matches_reference_tokenizer(vocabulary: Vocabulary, memo_slots: int) -> None:
    rng = random.Random(memo_slots)
    encoder = Encoder(vocabulary, memo_slots)
    texts = [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(12))) for _ in range(3000)
    ]
    expected = [ids[:-1].tolist() for ids in token_ids(vocabulary, texts)]
    for i in range(0, len(texts), 4):
        ids, offsets = encoder.encode(pa.array(texts[i : i + 4]))
        assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == expected[
            i : i + 4
        ]


@pytest.mark.parametrize("memo_slots", [3, 4096])
@pytest.mark.parametrize("name", ["byte_vocabulary", "word_vocabulary"])
def test_cached_encoding_matches_full_text_tokenization(request, name, memo_slots):
    assert_matches_reference_tokenizer(request.getfixturevalue(name), memo_slots)


def test_non_splittable_tokenizer_falls_back_to_full_texts(byte_vocabulary):
    definition = json.loads(byte_vocabulary.definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    assert_matches_reference_tokenizer(
        Vocabulary(json.dumps(definition), 2, 1 << 17), 64
    )


def test_stream_vbyte_encodes_one_to_four_bytes_with_separate_control_byte():
    control, data = stream_vbyte.encode(np.array([255, 256, 65536, 2**32 - 1]))
    assert (control.tolist(), data.tobytes().hex()) == (
        [0b11_10_01_00],
        "ff0001000001ffffffff",
    )
    values = np.array([*itertools.product([0, 300, 70_000, 2**24], repeat=4)]).ravel()
    assert np.array_equal(stream_vbyte.decode(*stream_vbyte.encode(values)), values)


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, tmp_path, word_vocabulary
):
    rows = [
        (None, "no id"),
        (-(2**63), "lowest"),
        (0, None),
        (1, ""),
        *[(2, "twice")] * 2,
    ]
    rows += [(3, prose(200_000, 0)), *((n, prose(n, n)) for n in range(4, 200))]
    docs = with_conflicting_columns(
        documents(spark, random.Random(0).sample(rows, len(rows))), "ids", "row"
    )
    output_dir = str(tmp_path / "tokens")
    write_token_files(docs, output_dir, word_vocabulary, shard_bytes=4000)

    ids = token_ids(word_vocabulary, [text for _, text in rows])
    starts = itertools.accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], start, len(tokens), tokens.tobytes())
        for row, start, tokens in zip(rows, starts, ids)
    ]
    assert (
        collect_rows(read_token_files(spark, output_dir).orderBy("start")) == expected
    )

    shards = sorted(tmp_path.glob("tokens/shard-*"))
    all_ids = np.concatenate(ids)
    ids_by_rank = np.fromfile(f"{output_dir}/vocabulary.u32", "<u4")
    assert len(shards) > 10
    assert (
        np.diff(np.bincount(all_ids, minlength=len(ids_by_rank))[ids_by_rank]) <= 0
    ).all()
    assert sum(shard.stat().st_size for shard in shards) < 1.3 * len(all_ids)

    # Truncate a shard to simulate corruption.
    shards[0].write_bytes(shards[0].read_bytes()[:-1])
    with pytest.raises(Exception, match="data bytes instead of"):
        read_token_files(spark, output_dir).collect()


def test_empty_input_writes_empty_store_that_cannot_be_overwritten(
    spark, tmp_path, word_vocabulary
):
    output_dir = str(tmp_path / "tokens")
    write_token_files(documents(spark, []), output_dir, word_vocabulary)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(1, "a")]), output_dir, word_vocabulary)
    assert read_token_files(spark, output_dir).isEmpty()


def test_sample_corpus_matches_reference_tokenizer(spark, sample_dir, word_vocabulary):
    docs = (
        queries.read_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    )
    ids = token_ids(word_vocabulary, [doc.text for doc in docs])
    starts = itertools.accumulate(map(len, ids), initial=0)
    expected = list(
        zip([doc.doc_id for doc in docs], starts, map(len, ids), map(zlib.crc32, ids))
    )
    assert_same_rows(queries.stored_token_ids(spark, sample_dir), expected)
