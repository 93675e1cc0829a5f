"""Lossless round-trip tests for bit-packed blocks and token files."""

import json
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmill.llm import tokenizing
from reelmill.llm.arrays import lengths_to_offsets
from reelmill.llm.frames import BLOCK_VALUES, decode_blocks, encode_blocks
from reelmill.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILE, export_token_ids
from reelmill.llm.token_files import (
    TokenFile,
    serialize_token_file,
    read_token_files,
    write_token_files,
)
from reelmill.llm.tokenizing import (
    TextEncoder,
    read_tokenizer,
    supports_per_word_encoding,
)
from tests.llm.corpus import documents
from tests.support.tables import read_table_rows

TEXT_FRAGMENTS = [
    *"aZ09'.,!<|> \t\n\r\x0b\x0c\x00\x1c\x85\xa0 　́éΣςİß中😀",
    "'s",
    "'ll",
    "<|endoftext|>",
    "the",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")).map(
        "".join
    ),
    min_size=1,
)


def reference_token_ids(texts, tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_str(read_tokenizer(tokenizer_file))
    return [
        [*encoding.ids, EOS_TOKEN_ID]
        for encoding in tokenizer.encode_batch(
            [t or "" for t in texts], add_special_tokens=False
        )
    ]


def read_token_ids(spark, token_dir):
    rows = read_token_files(spark, str(token_dir)).orderBy("start").collect()
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows), initial=0)
    )[:-1]
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


@pytest.mark.parametrize("percentile", [0, 50, 90, 100])
def test_blocks_round_trip_at_every_bit_width(percentile):
    rng = np.random.default_rng(0)
    uniform_blocks = [
        rng.integers(0, 2**bits, BLOCK_VALUES) + (2**32 - 2**bits) * (bits % 2)
        for bits in range(33)
    ]
    skewed_values = rng.integers(0, 2**32, 5000) >> rng.integers(0, 33, 5000)
    values = np.concatenate([*uniform_blocks, skewed_values])
    words, sizes = encode_blocks(values, percentile)
    assert (
        decode_blocks(words, lengths_to_offsets(sizes)[:-1])[: len(values)].tolist()
        == values.tolist()
    )


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    values = 1000 + np.arange(BLOCK_VALUES) % 4
    values[[5, 77]] = 1000 + (0x0102 << 2), 1000 + (3 << 2) + 1
    words, _ = encode_blocks(values, 90)
    assert words[:2].tolist() == [1000, 2 | 2 << 8 | 2 << 16]
    assert words[2 + 8 :].tobytes() == bytes([5, 77, 0x02, 0x01, 3, 0, 0, 0])


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_on_arbitrary_text(file, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 50)
    encoder = TextEncoder(read_tokenizer(file))
    tokenizer = Tokenizer.from_str(read_tokenizer(file))

    @settings(max_examples=300, deadline=None, database=None)
    @given(TEXTS)
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, lengths = encoder.encode(pa.array(texts))
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_encodings_match()


def test_per_word_encoding_requires_whitespace_insensitive_tokenizer():
    tokenizer_config = json.loads(read_tokenizer(TOKENIZER_FILE))
    assert supports_per_word_encoding(json.dumps(tokenizer_config))
    assert not supports_per_word_encoding(read_tokenizer("byte_bpe_50k.json"))
    assert not supports_per_word_encoding(
        json.dumps(
            {**tokenizer_config, "normalizer": {"type": "Prepend", "prepend": "x"}}
        )
    )
    assert not supports_per_word_encoding(
        json.dumps({**tokenizer_config, "added_tokens": [{"content": "two words"}]})
    )


def test_sample_data_round_trips_in_doc_id_order(spark, sample_dir, hot_keys):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    )
    ids = reference_token_ids([text for _, text in rows])
    expected = [
        (doc_id, start, len(doc_tokens), zlib.crc32(np.array(doc_tokens, "<u4")))
        for (doc_id, _), doc_tokens, start in zip(
            rows, ids, accumulate(map(len, ids), initial=0)
        )
    ]
    assert sorted(export_token_ids(spark, sample_dir).collect()) == expected


def test_edge_case_rows_round_trip_and_next_export_overwrites_them(spark, tmp_path):
    rows = [
        (None, "no id"),
        (-(2**63), None),
        (1, ""),
        (1, "b"),
        (1, "b"),
        (2, "very long " * 200_000),
        (2**62, " \n"),
    ]
    write_token_files(
        documents(spark, rows[::-1]), str(tmp_path), TOKENIZER_FILE, EOS_TOKEN_ID
    )
    assert read_token_ids(spark, tmp_path) == list(
        zip(
            [doc_id for doc_id, _ in rows],
            reference_token_ids([text for _, text in rows]),
        )
    )
    assert write_token_files(
        documents(spark, []), str(tmp_path), TOKENIZER_FILE, EOS_TOKEN_ID
    ).isEmpty()
    assert read_token_ids(spark, tmp_path) == []


def test_token_file_supports_range_reads_and_rejects_truncated_input():
    ids = np.random.default_rng(0).zipf(1.3, 999).astype(np.uint32)
    content = b"".join(
        serialize_token_file([(pa.array([7]), ids, np.array([999]))], EOS_TOKEN_ID, 90)
    )
    token_file = TokenFile(pa.BufferReader(content))
    for start, stop in [(0, 1), (127, 129), (128, 256), (700, 999)]:
        assert token_file.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(content[:-1]))
