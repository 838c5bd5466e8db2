"""Test that the output of each corpus pipeline stage is reflected in the packed sequences."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm.packing import unpack_sequences
from tallyhouse.storage.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_packing import TOKENIZER


def write_data_folder(spark, folder, docs_df):
    docs_df.write.parquet(f"{folder}/documents.parquet")
    make_df(spark, [], "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_pipeline_filters_deduplicates_redacts_and_packs_without_truncation(
    spark, tmp_path
):
    rng = random.Random(0)
    clean_texts = {doc_id: generate_prose(rng, 100) for doc_id in range(30)}
    # The email address and spam text are synthetic test data.
    texts = clean_texts | {
        5: f"{clean_texts[5]} Ask sam@example.org today.",
        40: clean_texts[1],
        41: f"{clean_texts[2]} Extra.",
    }
    texts |= {
        42: " ".join(f"WIN{n}$$$" for n in range(40)),
        **dict(enumerate(EDGE_CASE_TEXTS[:5], 50)),
    }
    docs_df = make_df(spark, [(doc_id, text, "web") for doc_id, text in texts.items()])
    pieces = unpack_sequences(
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, docs_df))
    ).collect()

    decoded = {
        piece.doc_id: TOKENIZER.decode(
            np.frombuffer(piece.piece_ids, "<u4")[:-1].tolist()
        )
        for piece in pieces
    }
    assert decoded == clean_texts | {5: f"{clean_texts[5]} Ask [EMAIL] today."}
    assert Counter(Counter(piece.doc_id for piece in pieces).values()) == {1: 15, 2: 15}


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path):
    rng = random.Random(1)
    duplicate_row = (20, generate_prose(rng, 50) + " 10.1.2.3", None)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        duplicate_row,
        duplicate_row,
        (None, generate_prose(rng, 50), "a"),
        (21, generate_prose(rng, 40_000), "b"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows), "kept", "n_words", "size"
    ).withColumn("n_chars", F.lit(None).cast("long"))
    folder = write_data_folder(spark, tmp_path, docs_df)
    results = {
        name: materialize(stage(spark, docs_df, folder), name)
        for name, stage in corpus_pipeline.STAGES
    }
    assert unpack_sequences(results.pop("packing")).where("start = 0").count() == len(
        rows
    )
    assert all(
        df.dtypes == docs_df.dtypes and {row.kept for row in df.collect()} == {"extra"}
        for df in results.values()
    )
    assert results["near_duplicates"].count() == len(rows) - 1
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in results["personal_data"].collect()
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_folder(spark, tmp_path, make_df(spark, []))
        ).collect()
        == []
    )
