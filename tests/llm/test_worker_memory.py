"""Test that Python workers use little memory relative to the executor heap. Texts are synthetic."""

import mmap
import random
import tracemalloc
from pathlib import Path

import pyarrow as pa

from tests.helpers import create_df, collect_rows
from tests.llm.samples import DOCS_SCHEMA, sample_words, vocabulary
from tremorwatch.llm import batches
from tremorwatch.llm.decontamination import find_leaks


def test_large_batch_is_fully_scanned_with_bounded_memory(spark, monkeypatch):
    rng, words = random.Random(3), vocabulary(1500)
    item = " ".join(rng.sample(words, 20))
    filler = " ".join(sample_words(rng, words, 500))
    texts = [
        f"{filler} {item}" if doc_id % 100 == 99 else filler for doc_id in range(4000)
    ]
    batch = pa.record_batch({"id": range(len(texts)), "text": texts})
    docs = create_df(spark, [], DOCS_SCHEMA)
    captured_udfs = []
    monkeypatch.setattr(
        type(docs), "mapInArrow", lambda df, f, _: captured_udfs.append(f) or df
    )
    find_leaks(docs, create_df(spark, [(1, item)], "item_id long, text string"))

    (search_udf,) = captured_udfs
    tracemalloc.start()
    try:
        leaks = pa.Table.from_batches(search_udf(iter([batch])))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert leaks["id"].to_pylist() == list(range(99, len(texts), 100))
    assert peak_bytes < 64 << 20


def test_worker_releases_memory_after_batch(spark):
    def measure_rss():
        pages = int(Path("/proc/self/statm").read_text().split()[1])
        return pa.record_batch({"bytes": [pages * mmap.PAGESIZE]})

    def allocate_and_measure(input_batches):
        # Arrow imports pandas on its first conversion; warm up to exclude that from the measurement.
        pa.array([0])
        for _ in input_batches:
            yield measure_rss()
            arrays = [pa.repeat(1, 1 << 17) for _ in range(100)]
            arrays.clear()
            yield measure_rss()
            yield measure_rss()

    rss_df = batches.map_batches(
        spark.range(1, numPartitions=1), allocate_and_measure, "bytes long"
    )
    (before,), _, (after,) = collect_rows(rss_df)
    assert after - before < 40 << 20
