"""End-to-end tests for the corpus pipeline, feeding each stage the previous stage's output."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from starsift.llm.tokenizing import Vocabulary
from starsift.scratch import materialize_as_parquet
from tests.llm.corpus import generate_sentences

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)


def test_every_stage_takes_effect(spark, tmp_path, either_join):
    rng = random.Random(1)
    unique_texts = [" ".join(generate_sentences(rng, 30)) for _ in range(5)]
    passage, benchmark_text = (
        " ".join(generate_sentences(rng, count)) for count in (10, 4)
    )
    texts = [
        unique_texts[0],
        None,
        "12 34",
        unique_texts[0].upper(),
        f"{unique_texts[0]} more",
        f"{unique_texts[1]} {passage}",
        f"{passage} {unique_texts[2]}",
        passage,
        f"{unique_texts[3]} {benchmark_text}",
        unique_texts[4],
    ]
    rows = [(n, text, "en", None, len(text or ""), "x") for n, text in enumerate(texts)]
    docs_df = spark.createDataFrame(rows + rows[-1:], DOCUMENTS_SCHEMA)
    pq.write_table(
        pa.table({"item_id": [0], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    doc_ids_by_stage, result_df = [], docs_df
    for _, stage in corpus_pipeline.STAGES:
        assert result_df.dtypes == docs_df.dtypes
        assert all(row.n_chars == len(row.text or "") for row in result_df.collect())
        result_df = materialize_as_parquet(stage(spark, result_df, str(tmp_path)))
        doc_ids_by_stage.append(sorted(row.doc_id for row in result_df.collect()))
    assert doc_ids_by_stage[:4] == [
        [0, 3, 4, 5, 6, 7, 8, 9, 9],
        [0, 5, 6, 7, 8, 9],
        [0, 5, 6, 8, 9],
        [0, 5, 6, 9],
    ]
    tokenizer = Tokenizer.from_str(Vocabulary.load("byte_bpe_50k.json", 0).definition)
    token_bytes = b"".join(
        row.ids for row in result_df.filter("doc_id = 6").orderBy("start").collect()
    )
    assert (
        tokenizer.decode(np.frombuffer(token_bytes, "<u4")[:-1].tolist())
        == unique_texts[2]
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": ["a b c"]}), tmp_path / "benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
