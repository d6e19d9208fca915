"""Test the corpus pipeline, where each stage consumes the previous stage's output."""

import random

import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from larder.llm.words import (
    BATCH_BYTES_CONFIG_KEY,
    SLICE_BYTES,
    configure_arrow_batch_size,
)
from larder.schemas import INT, LONG, STRING, record
from tests.builders import write_table
from tests.comparison import assert_same_rows
from tests.llm import corpus

DOCUMENTS_SCHEMA = record(
    doc_id=LONG, text=STRING, lang=STRING, score=STRING, identity=INT
)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    """Write a synthetic corpus in which only doc IDs 0-39, 60 and null should pass the filters."""
    rng = random.Random(1)
    question = corpus.prose(rng)
    texts = {
        doc_id: "\n".join(corpus.prose(rng) for _ in range(5)) for doc_id in range(60)
    }
    for doc_id in range(40, 60):
        texts[doc_id] = texts[doc_id].upper().replace(" ", "!!! ")
    texts |= {
        60: "\n".join(corpus.prose(rng) for _ in range(3000)),
        61: texts[0],
        62: texts[1] + " Ten lo.",
        63: f"{corpus.prose(rng)}\n{question}\n{corpus.prose(rng)}",
        64: None,
        65: "",
        None: corpus.prose(rng),
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()]
    write_table(data_dir, "documents", DOCUMENTS_SCHEMA, rows + rows[2:3])
    labels = [{"doc_id": doc_id, "quality": int(doc_id < 40)} for doc_id in range(60)]
    write_table(data_dir, "labels", record(doc_id=LONG, quality=INT), labels)
    items = [{"item_id": 1, "text": question}]
    write_table(data_dir, "benchmark", record(item_id=LONG, text=STRING), items)
    return str(data_dir)


def test_drops_low_quality_duplicate_and_contaminated_docs_then_encodes(
    spark, corpus_dir
):
    encoded_df = corpus_pipeline.run(spark, corpus_dir)
    assert encoded_df.columns == ["doc_id", "token_ids", "n_tokens", "decoded"]
    assert_same_rows(
        encoded_df.select("doc_id"), [(doc_id,) for doc_id in (*range(40), 60, None)]
    )
    assert encoded_df.filter("n_tokens = 0 OR n_tokens <> size(token_ids)").isEmpty()


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus_dir, folder, monkeypatch, capsys
):
    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.filter("assert_true(doc_id <> 7) IS NULL")

    quality_stage, dedup_stage, *rest = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [quality_stage, (dedup_stage[0], failing_stage), *rest],
    )
    with pytest.raises(SparkRuntimeException):
        corpus_pipeline.main([corpus_dir, folder])

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(quality_stage[0], failing_stage), dedup_stage, *rest],
    )
    corpus_pipeline.main([corpus_dir, folder])
    assert capsys.readouterr().out.splitlines() == [
        "quality_classifier: 46 documents",
        "minhash_near_dedup: 43 documents",
        "benchmark_decontamination: 42 documents",
        "bpe_encoding: 42 documents",
    ]


def test_stages_accept_empty_input_and_filters_preserve_schema(spark, corpus_dir):
    empty_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").filter(
        "doc_id < 0"
    )
    results = [
        stage(spark, empty_df, corpus_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result.isEmpty() for result in results)
    assert all(result.dtypes == empty_df.dtypes for result in results[:-1])


def test_arrow_batch_size_is_reduced_unless_already_configured(spark):
    session = spark.newSession()
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == str(2 * SLICE_BYTES)
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "1g")
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "1g"
