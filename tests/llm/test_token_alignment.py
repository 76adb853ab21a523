import hashlib
import re
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from settlecast.llm import tokenizer_pair
from settlecast.llm.queries import ALIGNED_FILES, token_alignments, tokenizer_path
from settlecast.llm.token_alignment import OUTPUTS, align_tokens, with_link_support
from settlecast.llm.tokenizer_pair import Tokenizer, TokenizerPair
from tests.llm.corpus import CLASHING_NAMES, EDGE_CASE_TEXTS, documents, generate_text

WHITESPACE_CHARS = (
    " \t\n\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u202f\u205f\u3000\ufeff"
)
EDGE_CASE_CHARS = WHITESPACE_CHARS + " " * 12 + "ab's1.é▁字、🙂"
WHITESPACE_TEXTS = [" ", "  ", "end ", "end  ", " start", "a" + " " * 70 + "b"]
AWKWARD = [*WHITESPACE_TEXTS, "<s> </s> <unk> <0x41>", "a ▁b"]


@pytest.fixture(scope="module")
def sides():
    return [Tokenizer.load(tokenizer_path(name)) for name in ALIGNED_FILES]


@pytest.fixture(scope="module")
def by_bytes(codec):
    """Return a reference aligner that runs both libraries on the full text and aligns by byte."""
    a = tokenizers.Tokenizer.from_file(tokenizer_path(ALIGNED_FILES[0]))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(ALIGNED_FILES[1])
    )

    def piece_to_bytes(piece):
        match = re.fullmatch("<0x(..)>", piece)
        return bytes.fromhex(match[1]) if match else piece.replace("▁", " ").encode()

    def align(text):
        prefixed = f" {text}" if text else ""
        a_ids, b_ids = a.encode(prefixed, add_special_tokens=False).ids, b.encode(
            text or ""
        )
        a_bytes = codec.decode(
            pa.array([[a_id] for a_id in a_ids], pa.list_(pa.int32()))
        ).to_pylist()
        token_bytes = a_bytes, [piece_to_bytes(b.id_to_piece(b_id)) for b_id in b_ids]
        if any(b"".join(tokens) != prefixed.encode() for tokens in token_bytes):
            a_ids, b_ids, token_bytes = [], [], ([], [])
        byte_to_token = (
            [index for index, token in enumerate(tokens) for _ in token]
            for tokens in token_bytes
        )
        links = sorted(set(zip(*byte_to_token)))
        groups = []
        for i, j in links:
            if not groups or (i not in groups[-1][0] and j not in groups[-1][1]):
                groups.append(({}, {}))
            groups[-1][0][i], groups[-1][1][j] = str(a_ids[i]), str(b_ids[j])
        pair_counts = Counter((a_ids[i], b_ids[j]) for i, j in links)
        return {
            **{"n_a": len(a_ids), "n_b": len(b_ids)},
            **{"n_groups": len(groups), "n_links": len(links)},
            **{"a_ids": a_ids, "b_ids": b_ids, "links": links},
            "groups": ";".join(
                "|".join(",".join(ids.values()) for ids in group) for group in groups
            ),
            "id_pairs": sorted((*pair, n) for pair, n in pair_counts.items()),
        }

    return align


def compute_alignment_support(alignments):
    counts = Counter(
        (a, b) for alignment in alignments for a, b, _ in alignment["id_pairs"]
    )
    max_counts = {a: n for (a, _), n in reversed(counts.most_common())}
    return [
        (
            sum(
                n for a, b, n in alignment["id_pairs"] if counts[a, b] == max_counts[a]
            ),
            sum(n * counts[a, b] for a, b, n in alignment["id_pairs"]),
        )
        for alignment in alignments
    ]


def test_align_tokens_matches_byte_level_reference(
    spark, sides, by_bytes, sample_texts
):
    texts = [
        *sample_texts[:40],
        *EDGE_CASE_TEXTS,
        *AWKWARD,
        generate_text(0, 40_000),
        "字" * 3_000,
    ]
    rows = sorted(align_tokens(documents(spark, texts), *sides).collect())
    for row, text in zip(rows, texts, strict=True):
        assert {name: row[name] for name in OUTPUTS} == by_bytes(text)
    assert [row.text for row in rows if not row.n_a] == [None, "", "a ▁b"]


def test_token_alignments_include_corpus_wide_support(
    spark, folder_of, by_bytes, sample_texts
):
    texts = [*sample_texts[:60], *sample_texts[:3], *EDGE_CASE_TEXTS, *AWKWARD]
    alignments = list(map(by_bytes, texts))
    expected = [
        (
            doc_id,
            alignment["n_a"],
            alignment["n_b"],
            alignment["n_groups"],
            alignment["n_links"],
            *support,
        )
        + (
            alignment["groups"]
            and hashlib.sha256(alignment["groups"].encode()).hexdigest(),
        )
        for doc_id, (alignment, support) in enumerate(
            zip(alignments, compute_alignment_support(alignments))
        )
    ]
    assert sorted(token_alignments(spark, folder_of(texts)).collect()) == expected


@pytest.mark.parametrize("max_shared_pairs", [10**6, -1], ids=["sent", "joined"])
def test_link_support_preserves_edge_case_rows_and_columns_with_broadcast_or_join(
    spread_out, sides, by_bytes, max_shared_pairs
):
    texts = [
        None,
        "",
        *[generate_text(1, 50)] * 70,
        *(generate_text(seed, 30) for seed in range(20)),
    ]
    passthrough = {
        name: f"own {name}" for name in [*CLASHING_NAMES, "number", "pair", "a_id"]
    }
    extra_columns = {
        name: lit(value)
        for name, value in (passthrough | {"n_best": "", "id_pairs": ""}).items()
    }
    docs = documents(spread_out, texts, [None, 1] * 46).withColumns(extra_columns)

    def collect_with_support(df):
        aligned = align_tokens(df, *sides, ["id_pairs"])
        return with_link_support(aligned, max_shared_pairs).collect()

    rows = collect_with_support(docs)
    expected = zip(texts, compute_alignment_support(list(map(by_bytes, texts))))
    assert Counter((row.text, (row.n_best, row.count_sum)) for row in rows) == Counter(
        expected
    )
    assert all(passthrough.items() <= row.asDict().items() for row in rows)
    assert collect_with_support(docs.limit(0)) == []


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARS)).map("".join), min_size=1, max_size=5
    )
)
def test_per_word_encoding_matches_full_text_encoding(sides, by_bytes, texts):
    encoded = TokenizerPair(*sides).encode(pa.array(texts, pa.string()))
    for ids, name in zip(encoded, ("a_ids", "b_ids")):
        assert ids.to_pylist() == [by_bytes(text)[name] for text in texts]


@pytest.mark.parametrize("cache_bytes", [0, 10**6])
def test_word_cache_hits_and_evictions_preserve_encoding(
    sides, by_bytes, monkeypatch, cache_bytes
):
    monkeypatch.setattr(tokenizer_pair, "CACHE_BYTES", cache_bytes)
    pair = TokenizerPair(*sides)
    for text in (generate_text(0, 300), generate_text(1, 300), generate_text(1, 300)):
        assert pair.encode(pa.array([text])).b.to_pylist() == [by_bytes(text)["b_ids"]]
