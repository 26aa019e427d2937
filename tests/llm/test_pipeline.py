"""The toxic and low-quality documents in these tests are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from meterflow.llm import corpus, packing
from tests.helpers import make_arrow_table
from tests.llm.texts import generate_prose, generate_prose_with_words

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, fingerprint string"


def write_corpus(data_dir: Path, texts: dict[int, str | None], toxic_ids=()) -> str:
    docs = [
        {"doc_id": doc_id, "text": text, "lang": "en" if doc_id % 3 else None}
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in texts if doc_id % 2]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, docs), data_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id long, toxic int", labels), data_dir / "labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    clean = {n: generate_prose(n, 150) for n in range(200)} | {
        200: generate_prose(200, 20_000)
    }
    toxic = {
        n: generate_prose_with_words(n, ["idiot", "scum", "moron"])
        for n in range(300, 340)
    }
    low_quality = {
        400: None,
        401: "",
        402: generate_prose(402, 150).replace(" ", "%%% "),
        403: "buy now " * 80,
    }
    duplicates = {500: clean[7], 501: clean[7], 502: clean[200] + " The end."}
    data_dir = write_corpus(tmp_path, clean | toxic | low_quality | duplicates, toxic)

    df = source_df = corpus.read(spark, data_dir, "documents")
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES,
        (clean | low_quality | duplicates, clean | duplicates, clean, clean),
    ):
        assert df.schema == source_df.schema
        stage(spark, df, data_dir).write.parquet(str(tmp_path / name))
        df = spark.read.parquet(str(tmp_path / name))
        assert {row.doc_id for row in df.select("doc_id").collect()} == set(expected)
    assert df.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    ]


def test_end_to_end_run_deduplicates_and_tokenizes(spark, tmp_path, library_tokenizer):
    data_dir = write_corpus(
        tmp_path, {1: generate_prose(1, 80), 2: generate_prose(1, 80), 3: None}
    )
    pieces_df = corpus_pipeline.run(spark, data_dir)
    assert [(row.doc_id, row.offset) for row in pieces_df.collect()] == [(1, 0)]
    (sequence,) = packing.build_sequences(pieces_df).collect()
    ids = [
        *library_tokenizer.encode(generate_prose(1, 80), add_special_tokens=False).ids,
        1,
    ]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == ids + [0] * sequence.padding


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {})).collect() == []
