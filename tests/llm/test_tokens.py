"""Tests that word-by-word encoding produces the same token IDs as tokenizing the full text."""

import json
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import wordwise
from tallyhouse.llm.settings import EXPORT_TOKENIZER, TRAINING_TOKENIZER
from tallyhouse.llm.tokens import CachingEncoder
from tallyhouse.llm.wordwise import read_vocabulary_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    decoded,
    reference_token_ids,
    generate_text,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0   　.,'aZΣİé7́中\x00",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[TRAINING_TOKENIZER, EXPORT_TOKENIZER])
def encoding(request):
    return request.param, CachingEncoder(read_vocabulary_file(request.param))


def assert_matches_reference_tokenizer(tokenizer_file, encoder, texts):
    encoded = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:]).to_pylist()
    assert list(map(decoded, encoded)) == [
        reference_token_ids(text, tokenizer_file) for text in texts
    ]


def test_encodes_edge_case_texts(encoding):
    assert encoding[1].wordwise
    assert_matches_reference_tokenizer(*encoding, EDGE_CASE_TEXTS)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_encodes_arbitrary_whitespace_and_punctuation(encoding, texts):
    assert_matches_reference_tokenizer(*encoding, texts)


def test_encodes_all_short_texts_in_one_batch(encoding):
    assert_matches_reference_tokenizer(
        *encoding, ["".join(chars) for chars in product(" \n\xa0a.'s", repeat=5)]
    )


def test_full_cache_does_not_change_token_ids(encoding, monkeypatch):
    monkeypatch.setattr(wordwise, "MEMO_BYTES", 500)
    for seed in range(4):
        assert_matches_reference_tokenizer(*encoding, [generate_text(seed, 300)])


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer_config = json.loads(read_vocabulary_file(TRAINING_TOKENIZER))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_file = tmp_path / "prefixing.json"
    tokenizer_file.write_text(json.dumps(tokenizer_config))
    encoder = CachingEncoder(tokenizer_file.read_bytes())
    assert not encoder.wordwise
    assert_matches_reference_tokenizer(
        str(tokenizer_file), encoder, EDGE_CASE_TEXTS[1:]
    )
