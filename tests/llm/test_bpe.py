import base64
import os
from hashlib import sha256
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table
from tests.support.compare import assert_same_rows
from tillgate.llm.batches import flatten_texts
from tillgate.llm.bpe import (
    DEFAULT_RANKS,
    Tokenizer,
    decode_documents,
    encode_documents,
)
from tillgate.llm.pretokenize import PreTokenizer
from tillgate.llm.queries import document_tokens

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file()


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_texts(tokenizer: Tokenizer, texts: list) -> list[list[int]]:
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


def test_pretokenizer_matches_regex_on_all_short_strings():
    texts = [
        "".join(chars) for n in range(6) for chars in product("' \nsrelx7!", repeat=n)
    ]
    data, offsets = flatten_texts(pa.array(texts))
    lengths = np.diff(PreTokenizer().piece_starts(data, offsets), append=len(data))
    split = regex.compile(PATTERN).findall
    assert lengths.tolist() == [len(piece) for text in texts for piece in split(text)]


@settings(max_examples=100)
@given(
    st.lists(st.text() | st.text("'slrevmdt \n\r\x1c\x85\xa0 é漢٣²🙂.a", max_size=60))
)
def test_token_ids_match_tiktoken(tokenizer, library, texts):
    assert encode_texts(tokenizer, texts) == list(map(library.encode_ordinary, texts))


def test_long_pieces_and_merge_ties_match_tiktoken(tokenizer, library):
    texts = [
        unit * n
        for unit in ("a", "ab", "=", " ", "漢", "09")
        for n in (3, 21, 64, 65, 1001)
    ]
    texts.append(generate_text(1, 3000).replace(" w", ""))
    assert encode_texts(tokenizer, texts) == list(map(library.encode_ordinary, texts))


def test_handles_full_cache_and_token_unreachable_by_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"ab": 256, b"xyz": 300}
    bpe = Tokenizer(ranks, cache_size=1)
    for _ in range(2):
        assert encode_texts(bpe, ["abab", "xyz", "xyzab"]) == [
            [256, 256],
            [300],
            [120, 121, 122, 256],
        ]
    with pytest.raises(IndexError):
        bpe.decode(np.array([299]), np.array([0, 1]))


def test_edge_case_rows_round_trip_with_offsets(spark, tokenizer, library):
    texts = [*EDGE_CASE_TEXTS, "It's <|endoftext|>  here\n", "x"]
    docs = table(
        spark, "text string, tokens int, decoded int", [(text, 1, 2) for text in texts]
    )
    tokens = encode_documents(docs, tokenizer).select("text", "decoded", "tokens.*")
    rows = decode_documents(tokens, tokenizer).collect()
    assert len(rows) == len(texts)
    for row in rows:
        original = (row.text or "").encode()
        assert row.decoded == original and row.n_tokens == len(row.ids)
        slices = [
            original[start:stop]
            for start, stop in pairwise([*row.offsets, len(original)])
        ]
        assert slices == library.decode_tokens_bytes(row.ids)
    assert encode_documents(docs.limit(0), tokenizer).count() == 0


def test_query_digests_match_tiktoken(spark, sample_dir, sample_documents, library):
    def compute_digests(text: str) -> tuple:
        ids = np.array(library.encode_ordinary(text), "<u4")
        return len(ids), sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()

    expected = [
        (row.doc_id, *compute_digests(row.text))
        for row in sample_documents.itertuples()
    ]
    assert_same_rows(document_tokens(spark, sample_dir), expected)
