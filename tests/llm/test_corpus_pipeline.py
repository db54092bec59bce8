"""All stages of the corpus pipeline, one after another, on documents with odd rows.

All texts are made up for the tests.
"""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

needs_tokenizers = pytest.mark.skipif(not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""),
                                                                      "byte_bpe_50k.json")),
                                      reason="TOKENIZER_DIR holds no tokenizers")


def texts():
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 9))) for _ in range(400)]
    good = [" ".join(rng.choice(words) for _ in range(120)) + "." for _ in range(120)]
    bad = ["$$$ buy | now | " * 40 + str(i) for i in range(60)]
    passage = " ".join(rng.choice(words) for _ in range(70))
    good[5] += " write to ann@host.example"
    good[7] += " " + passage
    good[90] += " " + passage
    return good + bad + [good[3], None, "", " "]


@needs_tokenizers
@pytest.mark.parametrize("empty", [False, True])
def test_stages_keep_columns_and_act_on_what_the_one_before_kept(spark, tmp_path, empty):
    data = texts()
    docs = spark.createDataFrame([(i, t, "k", 7) for i, t in enumerate(data)],
                                 "doc_id long, text string, size_class string, spans int")
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(180)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = docs.limit(0) if empty else docs
    kept = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "size_class", "spans"]
            assert docs.where("size_class <> 'k' or spans <> 7").count() == 0
            kept[name] = {r.doc_id: r.text for r in docs.collect()}
    if empty:
        assert docs.count() == 0
        return
    good = set(range(120))
    assert good <= kept["quality classifier"].keys() and not kept["quality classifier"].keys() & set(range(120, 180))
    assert 180 not in kept["near-duplicates"]  # a copy of document 3
    assert data[90].startswith(kept["repeated passages"][90]) and kept["repeated passages"][7] == data[7]
    assert kept["personal data"][5].endswith("write to <email>")
    assert good <= {r.doc_id for r in docs.collect()}
    assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0
