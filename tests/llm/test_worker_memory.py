"""Tests that a reused Python worker's memory usage stays roughly constant across tasks."""

import multiprocessing
import random
import re
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import pyarrow as pa
from pyspark.sql.functions import lpad

from starsift.llm import frames, worker_memory
from starsift.llm.tokenizing import Encoder, Vocabulary
from tests.llm.corpus import generate_words


def get_rss_mb():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


def sizes_after_encoders(count):
    definition = Vocabulary.load("byte_bpe_50k.json", 0).definition
    texts = pa.array([" ".join(generate_words(random.Random(1), 20_000))])
    rss_samples_mb = []
    for _ in range(count):
        Encoder(definition).encode(texts)
        worker_memory.release_memory()
        rss_samples_mb.append(get_rss_mb())
    return rss_samples_mb


def test_encoders_do_not_leak_memory():
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        rss_samples_mb = pool.submit(sizes_after_encoders, 8).result()
    assert rss_samples_mb[-1] - rss_samples_mb[1] < 5


def measure_batch_sizes(spark):
    """Send 16 MB of text to a Python worker and return the size of each Arrow batch in bytes."""
    texts_df = spark.range(0, 160, 1, 1).select(lpad("id", 100_000, "x").alias("text"))
    sizes_df = frames.map_partitions(
        texts_df,
        "size long",
        lambda batches: ({"size": [batch.nbytes]} for batch in batches),
    )
    return [row.size for row in sizes_df.collect()]


def test_default_batch_size_is_capped_for_long_texts(spark):
    sizes = measure_batch_sizes(spark)
    assert max(sizes) < 5_000_000 and sum(sizes) >= 16_000_000


def test_configured_batch_size_is_respected(spark, configure):
    configure({worker_memory.BATCH_BYTES_CONFIG_KEY: "32m"})
    assert len(measure_batch_sizes(spark)) == 1
