import json
import os
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stagelake.llm.bpe import BytePairCodec, decode_documents, encode_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    numbered,
    generate_random_text,
)

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
FRAGMENTS = [
    " ",
    "\n",
    "\x1c",
    " ",
    "'s",
    "'LL",
    "é",
    "Σ",
    "İ",
    "aaa",
    "42",
    "<|endoftext|>",
    "<|",
    "</w>",
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def both(name):
    return BytePairCodec(
        Path(path(name)).read_text(encoding="utf-8")
    ), Tokenizer.from_file(path(name))


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.text(max_size=6) | st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_and_decode_match_tokenizers_library(name, texts):
    codec, tokenizer = both(name)
    packed = codec.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in packed.to_pylist()
    ] == expected
    assert codec.decode(packed).to_pylist() == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in expected
    ]


def test_latin_character_encoding_matches_tokenizers_library_across_contexts():
    codec, tokenizer = both(WORD_LEVEL)
    templates = ("{}", "Ab{}", "{}c?!", "a{}'s", "a.{}", "{}\u0301.")
    texts = [
        template.format(chr(code_point))
        for code_point in range(0x180)
        for template in templates
    ]
    encoded = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in codec.encode(pa.array(texts)).to_pylist()
    ]
    assert encoded == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_supports_case_sensitive_tokenizer():
    config_json = json.dumps(
        json.loads(Path(path(WORD_LEVEL)).read_text(encoding="utf-8"))
        | {"normalizer": None}
    )
    text = "Plain Words, in MIXED case."
    ids = BytePairCodec(config_json).encode(pa.array([text]))[0].as_py()
    assert (
        np.frombuffer(ids, "<u4").tolist()
        == Tokenizer.from_str(config_json).encode(text, add_special_tokens=False).ids
    )


def test_encodes_documents_without_truncation(spark):
    rng = random.Random(9)
    rows = (
        numbered(
            [
                generate_random_text(rng, 400_000),
                "".join(rng.choices("abcde", k=50_000)),
            ]
        )
        + EDGE_CASE_ROWS
    )
    result = encode_documents(
        create_documents_df(spark, rows), path(WORD_LEVEL), with_decoded=True
    ).collect()
    texts = {doc_id: text or "" for doc_id, text, _ in rows}
    tokenizer = both(WORD_LEVEL)[1]
    assert len(result) == len(rows)
    for row in result:
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert (np.frombuffer(row.token_ids, "<u4").tolist(), row.n_tokens) == (
            ids,
            len(ids),
        )
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert_extra_columns_preserved(result)


def test_byte_level_round_trip_is_lossless(spark):
    encoded = encode_documents(
        create_documents_df(spark, EDGE_CASE_ROWS), path(BYTE_LEVEL)
    )
    decoded = decode_documents(encoded, path(BYTE_LEVEL)).collect()
    assert sorted(row.text for row in decoded) == sorted(
        text or "" for _, text, _ in EDGE_CASE_ROWS
    )


def test_decode_skips_out_of_vocabulary_ids():
    codec, tokenizer = both(WORD_LEVEL)
    ids = [320, 4_000_000, 321]
    assert codec.decode(
        pa.array([np.array(ids, "<u4").tobytes(), b""])
    ).to_pylist() == [tokenizer.decode(ids), ""]


def test_rejects_unsupported_model_config():
    config = json.loads(Path(path(WORD_LEVEL)).read_text(encoding="utf-8"))
    config["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="plain BPE"):
        BytePairCodec(json.dumps(config))


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_documents(create_documents_df(spark, []), path(WORD_LEVEL)).collect()
        == []
    )
