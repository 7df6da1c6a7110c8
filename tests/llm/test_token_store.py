import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfmart.llm import byte_bpe, queries, range_coder
from shelfmart.llm.byte_bpe import WordEncoder
from shelfmart.llm.token_store import (
    pack_block,
    read_block_index,
    read_tokens,
    unpack_block,
    write_tokens,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    text_batches,
    documents,
    generate_text,
    sample_rows,
    tokenizer_file,
)

BYTE_BPE = tokenizer_file("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(BYTE_BPE)
ENCODER = WordEncoder(Path(BYTE_BPE).read_text("utf-8"))
FRAGMENTS = [*" \n\t\r.,'stA1é×÷ß日ế😀\u00a0\u2003\u3000\u0085\x1c"]
FRAGMENTS += ["  ", "'ll", "the", "<|endoftext|>"]


def library_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def bits_per_id(ids: np.ndarray) -> float:
    encoded = range_coder.encode(ids)
    assert np.array_equal(range_coder.decode(encoded), ids)
    return 8 * len(encoded) / len(ids)


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.integers(0, 5) | st.integers(0, range_coder.MAX_ID), max_size=60),
    st.integers(1, 20),
)
def test_range_coder_round_trips_arbitrary_ids(ids, repeats):
    encoded = range_coder.encode(np.array(ids * repeats, np.uint32))
    assert range_coder.decode(encoded).tolist() == ids * repeats


def test_each_context_model_order_improves_compression():
    rng, count = np.random.default_rng(0), 200_000
    assert 8 < bits_per_id(rng.integers(0, 256, count)) < 8.5
    assert bits_per_id(rng.geometric(0.5, count)) < 2.5

    # About 5% of the IDs are random; the rest are determined by the previous one or two IDs.
    noise = np.where(rng.random(count) < 0.05, rng.integers(0, 64, count), 0).tolist()
    transitions = rng.integers(0, 64, (64, 64)).tolist()
    order1_ids, order2_ids = [0], [0, 0]
    for delta in noise:
        order1_ids.append((5 * order1_ids[-1] + 1 + delta) % 64)
        order2_ids.append((transitions[order2_ids[-2]][order2_ids[-1]] + delta) % 64)
    assert (
        bits_per_id(np.array(order1_ids)) < 1.2
        and bits_per_id(np.array(order2_ids)) < 1.5
    )


def test_rejects_out_of_range_ids_and_corrupt_blocks():
    with pytest.raises(ValueError, match="between"):
        range_coder.encode(np.array([range_coder.MAX_ID + 1]))
    block = pack_block(pa.array([7, None]), np.array([2, 1]), np.array([5, 0, 0]))
    assert unpack_block(block)[0].to_pylist() == [7, None]
    for offset in range(len(block)):
        with pytest.raises(ValueError, match="damaged"):
            unpack_block(
                block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
            )


@settings(max_examples=400, deadline=None)
@given(text_batches(FRAGMENTS))
def test_word_encoder_matches_reference_tokenizer(texts):
    ids, offsets = ENCODER.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(library_ids, texts)
    )


def test_tokenizes_each_distinct_word_once(monkeypatch):
    words, tokenize = [], byte_bpe._ask
    monkeypatch.setattr(
        byte_bpe,
        "_ask",
        lambda *args: words.extend(args[1].to_pylist()) or tokenize(*args),
    )
    for _ in range(2):
        ENCODER.encode(pa.array([" unheard" * 100]))
    assert words == [b" unheard"]


def test_full_cache_with_hash_collisions_returns_correct_ids(monkeypatch):
    monkeypatch.setattr(byte_bpe._WordCache.__init__, "__defaults__", (64, 1000))
    encoder = WordEncoder(Path(BYTE_BPE).read_text("utf-8"))
    for text in [generate_text(seed, 10) for seed in range(8)] * 2:
        assert encoder.encode(pa.array([text]))[0].tolist() == library_ids(text)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    definition = Path(tokenizer_file("word_bpe_49k.json")).read_text("utf-8")
    ids, _ = WordEncoder(definition).encode(pa.array(["Two  words, it's"]))
    expected = Tokenizer.from_str(definition).encode(
        "Two  words, it's", add_special_tokens=False
    )
    assert ids.tolist() == expected.ids


def test_sample_round_trip_preserves_order(spark, corpus):
    expected, start = [], 0
    for row in sorted(sample_rows(corpus, "documents"), key=lambda row: row["doc_id"]):
        ids = np.array([*library_ids(row["text"]), 0], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_store_round_trip(spark, corpus).collect()))
        == expected
    )


def test_edge_case_rows_round_trip_in_independent_blocks(
    spark, tmp_path, many_partitions
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        *(generate_text(n, 80) for n in range(40)),
    ]
    rows = [
        (None, "no id"),
        (-(2**63), "twice"),
        (-(2**63), "twice"),
        *enumerate(texts),
    ]
    df = documents(spark, rows[::-1]).withColumns({"id": F.lit(1), "start": F.lit(2)})
    path = str(tmp_path / "tokens")
    write_tokens(df, path, BYTE_BPE, end_id=50256, block_text_bytes=2000)
    index_df = read_block_index(spark, path)
    actual = read_tokens(index_df, path).orderBy("start").collect()
    assert [(row.doc_id, row.ids) for row in actual] == [
        (doc_id, [*library_ids(text), 50256]) for doc_id, text in rows
    ]
    assert [row.start for row in actual[1:]] == [
        row.start + row.n_tokens for row in actual[:-1]
    ]

    block_rows = read_tokens(
        index_df.filter("30 BETWEEN first_id AND last_id"), path
    ).collect()
    assert actual[33] in block_rows and len(block_rows) < 5


def test_handles_empty_input(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), BYTE_BPE, end_id=0)
    assert (
        read_tokens(read_block_index(spark, str(tmp_path)), str(tmp_path)).count() == 0
    )
