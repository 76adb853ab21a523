import base64
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from settlecast.errors import MalformedInputError
from settlecast.llm import byte_bpe, queries
from settlecast.sources.small import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_by_doc_id


def make_tiktoken_encoding(name):
    lines = Path(queries.tokenizer_path(name)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def library():
    return make_tiktoken_encoding(queries.BYTE_BPE_FILE)


def test_query_hashes_match_tiktoken_ids_and_text(
    spark, library, sample_texts, folder_of
):
    texts = [*EDGE_CASE_TEXTS, *sample_texts]
    expected = []
    for doc_id, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        digests = (
            hashlib.sha256(x.encode()) for x in (" ".join(map(str, ids)), text or "")
        )
        expected.append((doc_id, len(ids), *(digest.hexdigest() for digest in digests)))
    assert sorted(queries.bpe_round_trip(spark, folder_of(texts)).collect()) == expected


@settings(max_examples=60, deadline=None, derandomize=True)
@given(st.lists(st.text() | st.text("ab '\n1.é"), min_size=1, max_size=40))
def test_encoding_matches_tiktoken_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("fewest_side_by_side", [1, 10**9])
def test_equal_ranks_merge_left_to_right(
    codec, library, monkeypatch, fewest_side_by_side
):
    monkeypatch.setattr(byte_bpe, "FEWEST_SIDE_BY_SIDE", fewest_side_by_side)
    texts = [
        unit * n for unit in ("a", "ab", "=", "0", " ", "é") for n in range(1, 140)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode_ordinary_batch(
        texts
    )


def test_long_pretoken_is_merged_without_splitting(codec, library):
    texts = ["".join(random.Random(1).choices("etaoinshr", k=60_000)), "z" * 30_001]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode_ordinary_batch(
        texts
    )


def test_alternate_rank_file_matches_tiktoken(sample_texts):
    name = "byte_bpe_multi_50k.tiktoken"
    texts = [*EDGE_CASE_TEXTS[1:], *sample_texts[:30]]
    ids = byte_bpe.load_codec(queries.tokenizer_path(name)).encode(pa.array(texts))
    assert ids.to_pylist() == make_tiktoken_encoding(name).encode_ordinary_batch(texts)


def test_encode_decode_round_trip(spark, codec):
    encoded_df = byte_bpe.encode(documents(spark, EDGE_CASE_TEXTS), codec).drop("text")
    expected = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    assert collect_by_doc_id(byte_bpe.decode(encoded_df, codec), "decoded") == expected


def test_invalid_token_ids_decode_to_null(spark, codec):
    id_lists = [None, [], [64, 65], [64, None], [-1], [10**6]]
    records = [{"doc_id": n, "token_ids": ids} for n, ids in enumerate(id_lists)]
    df = create_small_df(spark, records, "doc_id int, token_ids array<int>")
    assert collect_by_doc_id(byte_bpe.decode(df, codec), "decoded") == [
        b"",
        b"",
        b"ab",
        None,
        None,
        None,
    ]


def test_vocabulary_must_cover_every_byte(tmp_path):
    (tmp_path / "few.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(MalformedInputError, match="every single byte"):
        byte_bpe.load_codec(tmp_path / "few.tiktoken")
