"""Tests that BPE encoding and decoding match the tokenizers library."""

import hashlib
import json
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dwellmark.llm import bpe
from dwellmark.llm.bpe_codec import LATIN_RANGES, Codec
from dwellmark.llm.inputs import read_documents, tokenizer_path
from dwellmark.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from dwellmark.operators.columns import create_local_df
from tests.llm.corpus import documents, random_text, with_clashing_columns
from tests.support import collect_sorted

EDGE_CASE_TEXTS = [
    "",
    " \n\t ",
    "It's 1,024 o'clock;  they'LL go!!\r\n\r\n",
    "ΟΔΟΣ İstanbul STRAẞE é 日本語 😀\x00\x1c\x85",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|>",
    "a" * 20_001,
    random_text(3_000, 1).replace(" ", ""),
    random_text(60_000, 2),
]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def tokenizer(request) -> tuple[str, Codec, Tokenizer]:
    path = tokenizer_path(request.param)
    return request.param, Codec(path), Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(tokenizer, texts: list[str]) -> None:
    _, codec, reference = tokenizer
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert codec.count(pa.array(texts)).tolist() == list(map(len, expected))
    assert codec.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_edge_case_texts_match_reference(tokenizer):
    assert_matches_reference_tokenizer(tokenizer, EDGE_CASE_TEXTS)
    assert_matches_reference_tokenizer(tokenizer, [""])


def test_all_fast_path_characters_match_reference(tokenizer):
    latin_chars = [
        chr(code_point)
        for first, last in LATIN_RANGES
        for code_point in range(first, last + 1)
    ]
    assert_matches_reference_tokenizer(
        tokenizer, [f"{c}a{c}1{c}!{c} {c}{c}  {c}'{c}\n{c}" for c in latin_chars]
    )


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text() | st.text("ab'slt \n1!<|>é"), min_size=1, max_size=5))
def test_arbitrary_text_matches_reference(tokenizer, texts):
    assert_matches_reference_tokenizer(tokenizer, texts)


def test_words_are_split_only_at_boundaries_no_token_spans():
    codec = Codec(tokenizer_path(BYTE_TOKENIZER))
    inner_pairs = {
        pair
        for token in codec.spellings.to_pylist()[:-1]
        for pair in zip(token, token[1:])
    }
    assert set(zip(*codec.merges.joinable.nonzero())) == inner_pairs
    _, is_fragment_start, _ = codec.merges.fragments(pa.array(["theqzthe"]))
    assert (
        is_fragment_start[0]
        and is_fragment_start[4]
        and not is_fragment_start[1:3].any()
    )


def test_dataframe_encode_decode_round_trip(spark, tokenizer):
    tokenizer_file, _, reference = tokenizer
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (2, EDGE_CASE_TEXTS[2]),
        (99, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    encoded = bpe.encode(docs, tokenizer_file, keep=docs.columns)
    assert sorted(encoded.columns) == sorted([*docs.columns, "token_ids"])
    ids = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, len(tokens), reference.decode(tokens, skip_special_tokens=False))
        for doc_id, tokens in ids
    ]
    decoded = bpe.decode(encoded, tokenizer_file, keep=["doc_id", "n_tokens", "text"])
    assert sorted(map(tuple, decoded.collect()), key=str) == sorted(expected, key=str)
    assert bpe.encode(
        docs.limit(0), tokenizer_file, packed=True, decoded=True
    ).isEmpty()


def test_decode_skips_null_and_unknown_ids(spark):
    encoded = create_local_df(
        spark,
        [(1, None), (2, [320, None, -4, 10**6, 321])],
        "doc_id long, token_ids array<int>",
    )
    assert collect_sorted(bpe.decode(encoded, WORD_TOKENIZER)) == [
        (1, ""),
        (2, "a</w> b</w>"),
    ]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    with open(tokenizer_path(WORD_TOKENIZER), encoding="utf-8") as file:
        spec = json.load(file)
    spec["model"]["dropout"] = 0.1
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        Codec(str(tmp_path / "other.json"))


def test_sample_digests_match_reference(spark, sample_tables):
    reference = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    expected = []
    for doc_id, text in collect_sorted(
        read_documents(spark, sample_tables), "doc_id", "text"
    ):
        ids = reference.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted(bpe_round_trip(spark, sample_tables)) == expected
