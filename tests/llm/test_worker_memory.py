"""What Python workers hold while they read texts, and what they keep afterwards."""

from __future__ import annotations

import gc
import os
import tracemalloc

import pyarrow as pa

from skyroutes.llm import language, packing
from skyroutes.llm.text import arrow_map


def test_a_batch_of_texts_takes_little_more_than_its_own_size():
    # Made-up texts, 4 MB in all.
    batch = pa.RecordBatch.from_pydict({"text": [f"{i} some words of a text " * 40 for i in range(4000)]})

    def count_words(part: pa.RecordBatch) -> pa.RecordBatch:
        first = language._letter_runs(part.column("text").to_pylist())[3]
        return pa.RecordBatch.from_pydict({"n": first[1:] - first[:-1]})

    language._characters()
    tracemalloc.start()
    try:
        total = sum(sum(out.column("n").to_pylist()) for out in arrow_map(count_words)([batch]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert total == 4000 * 40 * 5
    assert peak < 8_000_000


def test_workers_drop_the_known_words_after_packing(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "concat('word', id, ' and more') as text").repartition(4)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert packing.tokenised_pieces(docs, tokenizer).count() == 2000

    def kept(batches):
        for batch in batches:
            words = sum(len(x) for x in gc.get_objects() if type(x).__name__ == "WordIds")
            yield pa.RecordBatch.from_pydict({"words": pa.array([words] * min(batch.num_rows, 1), pa.int64())})

    found = spark.range(8, numPartitions=8).mapInArrow(kept, "words long").collect()
    assert [r.words for r in found] == [0] * 8
