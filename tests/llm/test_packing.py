import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from sunledger.llm import packing

TEXTS = ["", None, "a", "It's <|endoftext|> 12  \n\n x\t", "é" * 3000, " " * 5000, "word " * 4096, "ab\x1c\x85  c", "z" * 20000, "word " * 4096]


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences_without_gaps(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, length long")
    rows = packing.pack(packing.token_pieces(docs)).orderBy("doc_id", "piece").collect()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(TEXTS)}
    seen = dict.fromkeys(ids, 0)
    places = []
    for r in rows:
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["start"] == seen[r["doc_id"]] and len(part) == r["length"] <= 2048
        assert r["length"] == 2048 or r["piece"] == 0
        assert r["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
        seen[r["doc_id"]] += r["length"]
        places.append((r["sequence_id"], r["offset"], r["length"]))
    assert seen == {i: len(x) for i, x in ids.items()}
    ends = {}
    for sequence, offset, length in sorted(places):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= 2048


def test_layout_uses_the_histogram_up_near_the_lower_bound():
    draw = random.Random(5)
    for scale in (3, 400):
        counts = np.array([0, *(draw.randrange(scale) for _ in range(2048))])
        used = np.zeros_like(counts)
        sequences = 0
        for lengths, n in packing.plan_layout(counts):
            assert sum(lengths) <= 2048 and n > 0
            sequences += n
            for x in lengths:
                used[x] += n
        assert (used == counts).all()
        assert sequences <= 1.01 * max((counts * np.arange(2049)).sum() / 2048, counts[1025:].sum()) + 2


def test_one_common_length_and_nothing(spark):
    same = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"), F.lit(700).cast("long").alias("length"))
    packed = packing.pack(same)
    assert packed.select("sequence_id").distinct().count() == 2500
    assert packed.select("sequence_id", "offset").distinct().count() == 5000
    assert packing.pack(same.limit(0)).count() == 0
