"""Test BPE encoding against tiktoken and verify lossless round trips."""

import base64
import hashlib
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from stockledger.frames import create_small_dataframe
from stockledger.llm import byte_pairs, jobs
from stockledger.llm.byte_pairs import BytePairCodec
from tests.llm.corpora import (
    documents,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import sort_rows, rows

TEXT_FRAGMENTS = [
    "a",
    "aa",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "\x00",
    "'s",
    "'",
    "the",
    "1",
    "00",
    ".",
    "é",
    "語",
    "🙂",
]


def load_codec_and_reference(file_name):
    path = Path(os.environ["TOKENIZER_DIR"], file_name)
    entries = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    reference = tiktoken.Encoding(
        "test",
        pat_str=byte_pairs.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return BytePairCodec.load(str(path)), reference.encode_ordinary


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    return load_codec_and_reference(request.param)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_token_ids_match_tiktoken_and_round_trip(encoders, texts):
    codec, reference_encode = encoders
    ids = codec.encode(pa.array(["cut off", *texts])[1:])
    assert ids.to_pylist() == list(map(reference_encode, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_full_vocabulary_encoding_matches_tiktoken(encoders):
    codec, reference_encode = encoders
    tokens = codec.decode(pa.array([[rank] for rank in range(50_256)]))
    texts = [token.decode(errors="ignore") for token in tokens.to_pylist()]
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(reference_encode, texts)
    )


def test_handles_edge_case_rows(spark):
    codec, reference_encode = load_codec_and_reference(byte_pairs.DEFAULT_RANKS_FILE)
    input_rows = [
        (1, None),
        (2, ""),
        (3, "<|endoftext|>"),
        (3, "<|endoftext|>"),
        (None, "=" * 5001),
        (4, generate_text(0, 200_000)),
    ]
    encoded_df = byte_pairs.encode(
        with_clashing_columns(documents(spark, input_rows)), codec
    )
    assert rows(encoded_df) == sort_rows(
        (i, reference_encode(text or "")) for i, text in input_rows
    )
    decoded_df = byte_pairs.decode(encoded_df, codec)
    assert rows(decoded_df) == sort_rows(
        (i, (text or "").encode()) for i, text in input_rows
    )
    null_tokens_df = create_small_dataframe(
        spark, [(1, None), (2, [64, None])], "doc_id bigint, token_ids array<int>"
    )
    assert rows(byte_pairs.decode(null_tokens_df, codec)) == [(1, b""), (2, None)]
    assert byte_pairs.encode_and_verify(documents(spark, []), codec).isEmpty()


def test_sample_corpus_digests(spark, data_dir):
    _, reference_encode = load_codec_and_reference(byte_pairs.DEFAULT_RANKS_FILE)
    expected = []
    for doc in read_sample_table(data_dir / "sf0.01", "documents"):
        ids = reference_encode(doc["text"])
        hash_inputs = (struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode())
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(x).hexdigest() for x in hash_inputs),
            )
        )
    assert rows(
        jobs.compute_token_digests(spark, str(data_dir / "sf0.01"))
    ) == sort_rows(expected)


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        BytePairCodec({b"a": 0, b"b": 1, b"ab": 2})
