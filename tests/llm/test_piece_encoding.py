import hashlib
import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfmart.llm import piece_encoding, queries
from shelfmart.llm.piece_encoding import decode_pieces, encode_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    text_batches,
    documents,
    generate_text,
    sample_rows,
    tokenizer_file,
)

REFERENCE_TOKENIZER = SentencePieceProcessor(
    model_file=tokenizer_file("piece_bpe_32k.model")
)
FRAGMENTS = [*" ▁\n-=.aeé1日😀\U0001f9ff", " " * 7, "the", "ing", "ll", "----", "<s>"]


def library_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_bos=True, add_eos=True)


@settings(max_examples=300, deadline=None)
@given(text_batches(FRAGMENTS))
def test_encoding_matches_sentencepiece(texts):
    encoded = queries.piece_model().encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(library_ids, texts))


def test_encodes_repeated_patterns_with_tied_merge_ranks():
    texts = [
        f"{pattern * length}x"
        for pattern in (" ", "-", "a", "er")
        for length in range(1, 200)
    ]
    encoded = queries.piece_model().encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(library_ids, texts))


@settings(max_examples=300, deadline=None)
@given(text_batches([*FRAGMENTS, *"inorst", "ation", "er" * 9]), st.integers(1, 40))
def test_encoding_matches_sentencepiece_for_any_window_width(texts, width):
    with patch.multiple(
        piece_encoding, _LONGEST_IN_PASSES=2, _WINDOW=width, _MERGED_AT_ONCE=2000
    ):
        encoded = queries.piece_model().encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(library_ids, texts))


@pytest.mark.parametrize("width", [3, 16, 50, 200])
def test_encodes_repeated_patterns_and_long_words_across_windows(monkeypatch, width):
    monkeypatch.setattr(piece_encoding, "_WINDOW", width)
    texts = [
        f"{pattern * length}x"
        for pattern in (" ", "-", "a", "er")
        for length in range(500, 520)
    ]
    texts += [generate_text(seed, 300).replace(" ", "") for seed in range(20)]
    encoded = queries.piece_model().encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(library_ids, texts))


def test_peak_memory_is_bounded_for_million_character_word():
    model, text = queries.piece_model(), "A" * 10**6
    tracemalloc.start()
    encoded = model.encode(pa.array([text]))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert encoded.to_pylist() == [library_ids(text)]
    assert peak < 80 * len(text)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(3, 300) | st.integers(3, 31_999) | st.just(0)), min_size=1
    )
)
def test_decoding_matches_sentencepiece(id_lists):
    id_lists = [*id_lists, *([1, *ids, 2] for ids in id_lists)]
    decoded = queries.piece_model().decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == list(map(REFERENCE_TOKENIZER.decode, id_lists))


@pytest.mark.parametrize("ids", [[32_000], [-1], [5, None]])
def test_decoding_rejects_invalid_ids(ids):
    with pytest.raises(ValueError):
        queries.piece_model().decode(pa.array([ids]))


def test_sample_corpus_matches_sentencepiece(spark, corpus):
    expected = []
    for row in sample_rows(corpus, "documents"):
        ids = library_ids(row["text"])
        contents = np.array(ids, "<u4"), REFERENCE_TOKENIZER.decode(ids).encode()
        digests = [hashlib.sha256(content).hexdigest() for content in contents]
        expected.append((row["doc_id"], len(ids), *digests))
    assert (
        sorted(map(tuple, queries.piece_round_trip(spark, corpus).collect()))
        == expected
    )


def test_edge_cases_long_words_and_empty_input(spark):
    model = queries.piece_model()
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 400_000),
        generate_text(1, 10_000).replace(" ", ""),
        " " * 50_000,
    ]
    rows = [*enumerate(texts), (None, "one"), (None, "one")]
    docs = documents(spark, rows).withColumns(
        {"ids": F.lit("mine"), "decoded": F.lit(1)}
    )
    result = decode_pieces(encode_pieces(docs, model), model).toArrow()
    expected = [library_ids(text) for _, text in rows]
    assert result["ids"].to_pylist() == expected
    assert result["decoded"].to_pylist() == REFERENCE_TOKENIZER.decode(expected)
    assert decode_pieces(encode_pieces(documents(spark, []), model), model).count() == 0


def test_packed_round_trip_matches_sentencepiece(spark):
    model = queries.piece_model()
    encoded = encode_pieces(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), model, packed=True
    )
    result = (
        decode_pieces(encoded, model).select("ids", "n_tokens", "decoded").collect()
    )
    assert list(map(tuple, result)) == [
        (np.array(ids, "<u4").tobytes(), len(ids), REFERENCE_TOKENIZER.decode(ids))
        for ids in map(library_ids, EDGE_CASE_TEXTS)
    ]

    def decode_packed(*packed: bytes | None) -> list[str]:
        df = spark.createDataFrame([(ids,) for ids in packed], "ids binary")
        return [row.decoded for row in decode_pieces(df, model).collect()]

    assert decode_packed(None, b"") == ["", ""]
    with pytest.raises(PythonException, match="four bytes each"):
        decode_packed(bytes(5))
