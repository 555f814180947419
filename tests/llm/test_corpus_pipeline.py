"""All pipeline stages over a small made-up table with odd rows."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from keepwell.llm.resampling import lowest_of_largest


def test_stages(spark, tmp_path):
    rng = random.Random(2)
    line = lambda n: " ".join(rng.choice("tea cup rain house lamp river stone bread night road".split()) for _ in range(n))
    texts = ["\n".join(line(rng.randint(9, 30)) for _ in range(5)) for _ in range(60)]
    texts += [texts[0], texts[1] + " and more", None, "", " \n ", "###", "one"]
    rows = [(i, text, f"s{i % 3}" if i % 5 else None, 7, "x", 1.0, None, True) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard int, position string, draw double, removed_lines int, kept boolean")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(30).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")

    seen = {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, str(tmp_path))
        assert i == 4 or out.schema.names == docs.schema.names, name
        out.write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        seen[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    good, lean, unlike, mixed, encoded = seen.values()
    assert len(good) > 40 and not {62, 63, 64} & set(good)
    assert set(lean) == set(good) - ({60} if 0 in good else set())
    assert len(set(lean) - set(unlike)) <= 1 and set(mixed) <= set(unlike) and sorted(encoded) == sorted(mixed)

    empty = spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0


def test_lowest_of_largest(spark):
    rng = random.Random(3)
    values = [rng.gauss(0, 1e-9) for _ in range(300)] + [5e8, -7.0, 0.25, 0.25, 0.25] + [0.25 + i * 2**-54 for i in range(9)]
    draws = spark.createDataFrame([(v,) for v in values], "draw double")
    for count in (1, 2, 6, 100, len(values)):
        assert lowest_of_largest(draws, count) == sorted(values)[-count]
