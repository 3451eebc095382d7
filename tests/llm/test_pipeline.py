"""All stages of the corpus pipeline on a small table made up for the test, with odd rows."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline

RNG = np.random.default_rng(21)
GOOD = ["".join(RNG.choice(list("abcdefghijklmno"), RNG.integers(3, 9))) for _ in range(300)]


def text(n, junk=False):
    return " ".join(f"{'#$%|'[i % 4] * 4}{RNG.integers(99)}" if junk else RNG.choice(GOOD) for i in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [(i, text(80, i % 4 == 0), f"s{i % 3}", "mine", 5) for i in range(160)]
    item = text(12)
    rows += [(200, rows[1][1] + " more", "s0", "mine", 5), (201, f"{text(30)} {item} {text(30)}", "s1", "mine", 5),
             *[(300, text(60), None, "mine", 5)] * 3, (None, text(70), "s1", "mine", 5), (None, text(71), "s1", "mine", 5),
             (301, None, "s2", "mine", 5), (302, "", "s2", "mine", 5)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, score string, shard int").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(160)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path), rows


def test_each_stage_keeps_what_it_should(spark, folder):
    path, rows = folder
    docs, kept = spark.read.parquet(f"{path}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, path)
        assert out.columns == docs.columns
        out.write.parquet(f"{path}/stage-{number}")
        docs = spark.read.parquet(f"{path}/stage-{number}")
        kept.append(Counter((r.doc_id, r.text, r.source) for r in docs.collect()))
    start = Counter((r[0], r[1], r[2]) for r in rows)
    good, single, clean, mixed, sharded = kept
    junk = {i for i in range(160) if i % 4 == 0}
    wordy = lambda counts: Counter({k: n for k, n in counts.items() if k[1]})
    assert wordy(good) == wordy(Counter({k: n for k, n in start.items() if k[0] not in junk}))
    assert good - single == Counter({k: 1 for k in start if k[0] == 200})
    assert single - clean == Counter({k: 1 for k in start if k[0] == 201})
    assert all(mixed[k] % n == 0 and mixed[k] <= 2 * n for k, n in clean.items()) and set(mixed) <= set(clean)
    assert all(mixed[k] for k in clean if k[0] == 300 or k[0] is None) and sharded == mixed
    assert {r.shard for r in docs.select("shard").distinct().collect()} <= set(range(8))
