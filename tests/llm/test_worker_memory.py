"""Test for memory leaks, since Python workers are reused across tasks. All test words are synthetic."""

import gc
import mmap
from pathlib import Path

import numpy as np
import pyarrow as pa

from tarnflow.llm.batches import map_batches
from tarnflow.session import tuned
from tests.llm.corpora import get_reference_token_ids

STATM_PATH = Path("/proc/self/statm")
PAGES_PER_MB = 2**20 // mmap.PAGESIZE


def make_distinct_words(start, end):
    return " ".join(
        str(number).translate(str.maketrans("0123456789", "qzxjkvwgfh")) * 2
        for number in range(start, end)
    )


def encode_texts(encoding, *texts):
    return [
        ids.tolist()
        for _, ids, _ in encoding.encode(
            pa.record_batch({"text": [text]}) for text in texts
        )
    ]


def test_worker_releases_freed_memory_between_batches(spark):
    def allocate_and_measure_rss(batches):
        retained_arrays = []
        for batch_index, _ in enumerate(batches):
            rss_pages = int(STATM_PATH.read_text().split()[1])
            if batch_index == 1:
                # Allocate 128 MB and retain a few arrays to fragment the heap so it cannot shrink automatically.
                retained_arrays += [np.ones(2**16, np.uint8) for _ in range(2**11)][
                    ::-100
                ]
            yield {"mb": [rss_pages // PAGES_PER_MB]}

    with tuned(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        # Ignore the first batch, which may still trigger module imports.
        _, before, after = map_batches(
            spark.range(3, numPartitions=1), allocate_and_measure_rss, "mb long"
        ).collect()
    assert after.mb - before.mb < 32


def test_repeated_encoding_does_not_leak_memory(encoding):
    text = make_distinct_words(10_000, 20_000)
    rss_samples_mb = []
    for _ in range(20):
        encode_texts(encoding, text)
        gc.collect()
        rss_samples_mb.append(int(STATM_PATH.read_text().split()[1]) / PAGES_PER_MB)
    assert np.median(np.diff(rss_samples_mb)) < 1


def test_encoder_is_freed_with_gc_disabled(encoding):
    gc.collect()
    gc.disable()
    try:
        bytes_before = pa.total_allocated_bytes()
        encode_texts(encoding, make_distinct_words(0, 1000))
        assert pa.total_allocated_bytes() == bytes_before
    finally:
        gc.enable()


def test_mixed_cached_and_uncached_words_match_reference_tokenizer(encoding):
    texts = [
        make_distinct_words(start, start + 20_000).replace("kk", "к")
        for start in (10_000, 0, 5000)
    ] + [""]
    assert encode_texts(encoding, *texts) == get_reference_token_ids(encoding, texts)
