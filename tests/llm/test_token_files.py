import os
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallylake.llm import tokenizing
from tallylake.llm.simple8b import BLOCK_IDS, decode, encode
from tallylake.llm.token_files import (
    TokenFileReader,
    read_token_files,
    write_token_files,
)
from tallylake.llm.tokenizing import TextEncoder
from tests.llm.corpus import documents, generate_sentence, with_conflicting_columns

BYTE_BPE = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
WORD_BPE = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t\r\v\f\x1c\x85\xa0\u1680\u2003\u2028\u3000\0",
    *"aé1.'中😀\u0800",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]


def repeated_values_strategy(bits):
    run = st.integers(0, bits).flatmap(
        lambda width: st.tuples(st.integers(0, 2**width - 1), st.integers(1, 300))
    )
    return st.lists(run, max_size=40).map(
        lambda runs: [value for value, count in runs for _ in range(count)]
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.one_of(
        st.tuples(st.just("<u2"), repeated_values_strategy(16)),
        st.tuples(st.just("<u4"), repeated_values_strategy(32)),
    )
)
def test_simple8b_round_trip(case):
    ids = np.array(case[1], case[0])
    assert decode(*encode(ids), ids.dtype)[: len(ids)].tolist() == case[1]


@pytest.mark.parametrize("id_type", ["<u2", "<u4"])
def test_decodes_mixed_bit_widths_and_individual_blocks(id_type):
    rng = np.random.default_rng(0)
    widths = rng.integers(0, 8 * np.dtype(id_type).itemsize + 1, 5 * BLOCK_IDS)
    ids = np.maximum(2**widths - rng.integers(1, 3, len(widths)), 0).astype(id_type)
    words, blocks = encode(ids)
    assert (decode(words, blocks, ids.dtype) == ids).all()
    assert (
        decode(words, blocks[3:4], ids.dtype) == ids[3 * BLOCK_IDS : 4 * BLOCK_IDS]
    ).all()


def test_packed_word_layout():
    words, _ = encode(
        np.array([20_000, 20_001, 20_002, 20_003] * (BLOCK_IDS // 4), "<u2")
    )
    assert set(words.tolist()) == {
        12 << 60 | 20_003 << 45 | 20_002 << 30 | 20_001 << 15 | 20_000
    }


def test_escaped_outliers_do_not_increase_adjacent_bit_widths():
    ids = np.full(BLOCK_IDS, 2, "<u2")
    ids[::30] = 50_000
    words, blocks = encode(ids)
    assert (blocks["code_words"].tolist(), blocks["escape_words"].tolist()) == (
        [69],
        [18],
    )
    assert (decode(words, blocks, ids.dtype) == ids).all()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(BYTE_BPE)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(Path(BYTE_BPE).read_text())


def assert_same_ids(encoder, reference_tokenizer, texts):
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.one_of(st.lists(st.sampled_from(FRAGMENTS)).map("".join), st.text()),
        min_size=1,
        max_size=6,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(encoder, library, texts):
    assert_same_ids(encoder, library, texts)


def test_cache_overflow_does_not_change_token_ids(encoder, library, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_PIECES", 50)
    for seed in (1, 2, 1):
        assert_same_ids(encoder, library, [generate_sentence(seed, 700)])


def test_other_tokenizers_fall_back_to_full_text_encoding():
    assert_same_ids(
        TextEncoder(Path(WORD_BPE).read_text()),
        Tokenizer.from_file(WORD_BPE),
        ["Two  Words", "", "é\n"],
    )


def read_tokenized_docs(spark, token_dir):
    rows = (
        read_token_files(spark, str(token_dir)).orderBy("start", "n_tokens").collect()
    )
    return [
        (row.doc_id, row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist())
        for row in rows
    ]


@pytest.mark.parametrize("end", [[2], [70_000], []])
def test_token_files_round_trip_with_edge_case_rows(spark, library, tmp_path, end):
    rows = [
        (None, "no id"),
        (-4, None),
        (-3, "repeated"),
        (-3, "repeated"),
        (-3, "tied"),
        (-2, ""),
        *((seed * 7, generate_sentence(seed, 2000)) for seed in range(200)),
        (2**62, generate_sentence(0, 250_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows[::-1]))
    manifest = write_token_files(
        docs, str(tmp_path), BYTE_BPE, end[0] if end else None, shards=5
    ).collect()
    ids = [
        encoding.ids + end
        for encoding in library.encode_batch(
            [text or "" for _, text in rows], add_special_tokens=False
        )
    ]
    offsets = accumulate(map(len, ids), initial=0)
    assert len(manifest) > 2
    assert read_tokenized_docs(spark, tmp_path) == [
        (row[0], offset, len(tokens), tokens)
        for row, offset, tokens in zip(rows, offsets, ids)
    ]
    with pa.OSFile(str(tmp_path / manifest[0].file)) as stream:
        assert (
            TokenFileReader(stream).ids(3000, 9001).tolist()
            == sum(ids[:10], [])[3000:9001]
        )


def test_rejects_invalid_token_file():
    with pytest.raises(ValueError):
        TokenFileReader(pa.BufferReader(b"not a token file"))


def test_empty_table(spark, tmp_path):
    assert (
        write_token_files(documents(spark, []), str(tmp_path), BYTE_BPE, 2).collect()
        == []
    )
    assert read_tokenized_docs(spark, tmp_path) == []
