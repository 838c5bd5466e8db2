"""Tests that sequence packing preserves every token ID and assigns the same bins as naive first-fit decreasing."""

import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.packing import (
    SequenceFormat,
    first_fit_decreasing,
    pack_documents,
    unpack_sequences,
)
from tallyhouse.llm.queries import TOKENIZER_FILE, packed_pieces, tokenizer_path
from tallyhouse.llm.texts import Buffer
from tallyhouse.llm.tokens import worker_encoder
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_df,
    make_documents,
    generate_prose,
    stored,
    with_conflicting_columns,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER = Tokenizer.from_file(str(TOKENIZER_DIR / TOKENIZER_FILE))
TOKENIZER.encode_special_tokens = True
ENCODER = worker_encoder((TOKENIZER_DIR / TOKENIZER_FILE).read_text())


def reference_token_ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids + [0]


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(Buffer.of(pa.array(texts, pa.string())))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@given(st.lists(st.integers(1, 30), max_size=60))
def test_first_fit_decreasing_matches_linear_search(sizes):
    remaining_capacity = [30] * len(sizes)
    expected = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        expected[item] = next(
            i
            for i, capacity in enumerate(remaining_capacity)
            if capacity >= sizes[item]
        )
        remaining_capacity[expected[item]] -= sizes[item]
    assert first_fit_decreasing(sizes, 30) == expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text("ab   's1.,\n\t\u00a0\u2003\x85\x1céП漢😀", max_size=30) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode_to_lists(ENCODER, texts) == [
        reference_token_ids(text)[:-1] for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = TOKENIZER_DIR / "word_bpe_49k.json"
    texts = ["Some  Text, here", "", "more"]
    expected = [
        enc.ids
        for enc in Tokenizer.from_file(str(path)).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert encode_to_lists(worker_encoder(path.read_text()), texts) == expected


def test_packing_preserves_all_chunks_of_edge_case_long_and_duplicate_rows(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 30_000),
        *(generate_prose(rng, rng.randint(1, 60)) for _ in range(80)),
    ]
    rows = [*enumerate(texts), (3, "one"), (3, "one"), (None, "no id")]
    docs_df = with_conflicting_columns(make_df(spark, rows), "group", "sequence_id")
    seq_format = SequenceFormat(48, pad_id=7)
    packed_df = pack_documents(
        docs_df, tokenizer_path(), seq_format, group_bytes=60_000
    )
    sequences = packed_df.collect()

    expected = Counter(
        (doc_id, start, len(ids), tuple(ids[start : start + 48]))
        for doc_id, ids in (
            (doc_id, reference_token_ids(text)) for doc_id, text in rows
        )
        for start in range(0, len(ids), 48)
    )
    chunks = unpack_sequences(packed_df).collect()
    actual = Counter(
        (
            row.doc_id,
            row.start,
            row.doc_tokens,
            tuple(np.frombuffer(row.piece_ids, "<u4")),
        )
        for row in chunks
    )
    assert actual == expected
    assert len({seq.sequence_id for seq in sequences}) == len(sequences)
    for seq in sequences:
        assert [*seq.offsets, seq.n_tokens] == [0, *np.cumsum(seq.lengths)]
        padding = (
            [] if seq.n_tokens in (1, 2, 4, 8, 16, 32) else [7] * (48 - seq.n_tokens)
        )
        assert np.frombuffer(seq.token_ids, "<u4")[seq.n_tokens :].tolist() == padding
    repacked = pack_documents(
        docs_df.repartition(3), tokenizer_path(), seq_format, group_bytes=60_000
    ).collect()
    assert sorted(repacked) == sorted(sequences)


def test_handles_empty_input_null_text_and_invalid_sequence_length(spark):
    assert pack_documents(make_documents(spark, []), tokenizer_path()).collect() == []
    assert [
        seq.token_ids
        for seq in pack_documents(
            make_documents(spark, [None]), tokenizer_path()
        ).collect()
    ] == [bytes(4)]
    with pytest.raises(ValueError):
        pack_documents(make_documents(spark, []), tokenizer_path(), SequenceFormat(0))


def test_packs_sample_corpus_losslessly_with_little_padding(spark, medium_data):
    ids = {
        row["doc_id"]: np.array(reference_token_ids(row["text"]), "<u4")
        for row in stored(medium_data, "documents")
    }
    chunks = packed_pieces(spark, medium_data).collect()
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length])
        for row in chunks
    )
    assert sum(row.length for row in chunks) == (
        total_tokens := sum(map(len, ids.values()))
    )
    assert total_tokens > 0.99 * 1024 * len({row.sequence_id for row in chunks})
