import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from gleanery.llm.arrays import Ragged
from gleanery.llm.tokens import ChunkCache, Encoder, find_chunk_boundaries
from tests.llm.corpora import EDGE_CASE_FRAGMENTS

edge_case_texts = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join), max_size=5
)


def encode_texts(encoder, texts):
    array = pa.array([text.encode() for text in texts], pa.binary())
    return [ids.tolist() for ids in encoder.encode(array)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(vocabulary, name):
    tokenizer = Tokenizer.from_file(vocabulary(name))
    encoder = Encoder(tokenizer.to_str())
    tokenizer.encode_special_tokens = True

    @settings(max_examples=1500, deadline=None)
    @given(edge_case_texts)
    def check(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode_texts(encoder, texts) == expected

    check()


def test_boundary_sensitive_tokenizer_falls_back_to_full_text_encoding(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "one, two.\nthree"
    assert encode_texts(Encoder(tokenizer.to_str()), [text]) == [
        tokenizer.encode(text).ids
    ]


def test_cache_encodes_each_chunk_once_until_eviction():
    cache_misses = []
    cache = ChunkCache(
        lambda chunk: cache_misses.append(chunk) or bytes([len(chunk), 0, 0, 0]), 1
    )
    texts = Ragged.of_binary(pa.array([b"to be or", b"to be"]))
    for _ in range(2):
        assert list(map(list, cache.apply(texts, find_chunk_boundaries(texts)))) == [
            [2, 3, 3],
            [2, 3],
        ]
    assert cache_misses == [b"to", b" be", b" or"]
    assert cache.make_room()
    cache.apply(texts, find_chunk_boundaries(texts))
    assert len(cache_misses) == 6
