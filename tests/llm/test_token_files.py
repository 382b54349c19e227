from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from gleanery.llm.shards import ShardReader, pack_bits, unpack_bits
from gleanery.llm.token_files import TokenFiles
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_rows,
    generate_text,
)
from tests.support import records


@pytest.fixture
def path(vocabulary):
    return vocabulary("byte_bpe_50k.json")


@pytest.mark.parametrize("bits", [1, 3, 8, 13, 16, 17, 31, 32])
def test_bit_packing_is_contiguous_and_round_trips(bits):
    for count in (0, 1, 8, 21):
        ids = np.random.default_rng(count).integers(1 << bits, size=count)
        packed_int = sum(int(value) << bits * index for index, value in enumerate(ids))
        data = pack_bits(ids, bits)
        assert data == packed_int.to_bytes(-(-count * bits // 8), "little")
        assert unpack_bits(data, bits, count).tolist() == ids.tolist()


@pytest.mark.parametrize(("end_id", "bits"), [(2, 16), (100_000, 17)])
def test_documents_round_trip_in_doc_id_order(
    spark, small_batches, tmp_path, path, end_id, bits
):
    rows = [*generate_rows(60), *EDGE_CASE_ROWS, (500, generate_text(500, 20_000))]
    token_files = TokenFiles(spark, f"file:{tmp_path}/a folder")
    token_files.write(create_corpus_df(spark, rows), path, end_id=end_id, block_ids=100)
    actual = records(token_files.read().orderBy("start"))
    reference_encode = plain.load_reference_encoder(path, end_id)
    assert Counter((row["doc_id"], row["ids"]) for row in actual) == Counter(
        (doc_id, plain.pack_ids(reference_encode(text))) for doc_id, text in rows
    )
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row["doc_id"] for row in actual] == [*non_null_ids, None, None]
    end_offsets = list(accumulate(len(row["ids"]) // 4 for row in actual))
    assert [row["start"] + row["n_tokens"] for row in actual] == end_offsets
    rows_in_range = [row for row in actual if row["doc_id"] in range(10, 41)]
    assert records(token_files.read((10, 40)).orderBy("start")) == rows_in_range
    shards = [ShardReader(pa.OSFile(str(file))) for file in tmp_path.glob("*/*.tokens")]
    assert len(shards) > 1 and {shard.bits for shard in shards} == {bits}


def test_ignores_orphaned_shards_and_detects_corruption(spark, tmp_path, path):
    token_files = TokenFiles(spark, str(tmp_path))
    token_files.write(create_corpus_df(spark, [(1, "some words")]), path, end_id=2)
    (shard_path,) = tmp_path.glob("*.tokens")
    # Simulate a partial file left by a failed task and, further down, a flipped bit.
    (tmp_path / "shard-000000-lost.tokens").write_bytes(shard_path.read_bytes()[:5])
    assert token_files.read().count() == 1
    data = shard_path.read_bytes()
    with pytest.raises(ValueError, match="damaged"):
        ShardReader(pa.BufferReader(bytes([data[0] ^ 1]) + data[1:])).ids(0, 1)
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(data[:-1]))
    with pytest.raises(Exception, match="already exists"):
        token_files.write(create_corpus_df(spark, []), path, end_id=2)


def test_empty_input_writes_no_shards(spark, tmp_path, path):
    token_files = TokenFiles(spark, str(tmp_path))
    token_files.write(create_corpus_df(spark, []), path, end_id=2)
    assert token_files.read().count() == token_files.manifest().count() == 0
