"""License scans, source audits and vector clusters against plain versions, on rows made up for the tests."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import centroids, jobs, license_scan, source_audit

RNG = np.random.default_rng(11)
WORDS = ["".join(RNG.choice(list("abcdefghijé"), RNG.integers(1, 12))) for _ in range(60)]
LICENSE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Prose with notices, terms that share long beginnings, nulls, empty and long texts and repeated rows."""
    prose = [" ".join(RNG.choice(WORDS, RNG.integers(1, 90))) for _ in range(150)]
    notices = [text for _, text in license_scan.NOTICES]
    prose[:len(notices)] = [f"{p}\n{n}\n{p}" for p, n in zip(prose, notices)]
    prose[30] = "Apache LICENSE, apache-license general public general public license MIT\nLicense"
    prose[31:34] = ["abcdefgh abcdefghi abcdefghijklmnop abcdefghijklmnopq Éa éa ÉA x1y"] * 3
    prose[34] = " ".join(RNG.choice(WORDS, 20_000)) + " released under the mit license"
    prose[35:38] = [None, "", " 12 \n--"]
    prose[38] = "ab" * 3000
    prose[39] = "Permission granted free of charge to any person, hereby obtaining a copy of this software and associated docs"
    found = [(i, t, (None, "en", "de", "")[i % 4], (None, "a", "b", "ü", "c")[i % 5]) for i, t in enumerate(prose)]
    return [*found, found[31], found[40], (900, "only here", "xx", "a"), (901, None, "xx", "b"), (None, "ab", "en", "a")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumns(
        {"n_words": F.lit("x"), "term": F.lit(1), "value": F.lit(None).cast("string")}).repartition(3)


def notice_shares(text, least):
    """Every notice against every block of twice its length, rounded up to a power of two."""
    words, by_block, best = re.findall(LICENSE_WORD, lower_ascii(text)), defaultdict(list), {}
    for label, notice in license_scan.NOTICES:
        listed = re.findall(LICENSE_WORD, lower_ascii(notice))
        step = 2 ** math.ceil(math.log2(len(listed)))
        for start in range(0, len(words), step):
            share = len(set(words[start:start + 2 * step]) & set(listed)) / len(set(listed))
            if share >= least:
                by_block[start, step].append((label, share, set(listed)))
    for found in by_block.values():
        for label, share, listed in found:
            if not any(listed < other for *_, other in found):
                best[label] = max(best.get(label, 0), share)
    return best


@pytest.mark.parametrize("least", [0.9, 0.6])
def test_license_scan_equals_comparing_all_blocks(docs, rows, least):
    found = license_scan.scan_licenses(docs, ["doc_id", "value"], "text", least=least).collect()
    results = defaultdict(list)
    for r in found:
        results[r.doc_id].append((r.n_words, [tuple(p) for p in r.phrases], {n.label: n.share for n in r.notices}))
    assert len(found) == len(rows)
    for key, text, *_ in rows:
        words = re.findall(LICENSE_WORD, lower_ascii(text))
        phrases = [(label, i) for label, p in license_scan.PHRASES for i in range(len(words))
                   if words[i:i + len(p.split())] == p.split()]
        assert results[key][0] == (len(words), phrases, notice_shares(text, least)), key


def test_every_notice_is_found_in_its_own_text(docs):
    found = {r.doc_id: [n.label for n in r.notices] for r in license_scan.scan_licenses(docs, ["doc_id"], "text").collect()}
    for i, (label, _) in enumerate(license_scan.NOTICES):
        assert label in found[i]
    assert found[39] == []


def audit(rows, least_docs, top=50):
    """The audit by counting words in dictionaries and exact fractions."""
    counts, seen, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        words = re.findall(TERM, lower_ascii(text))
        counts[lang or "", source or ""].update(words)
        seen[lang or ""].update(set(words))
        sources[lang or ""].add(source or "")
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in seen[lang].items() if n >= least_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + math.floor(Fraction(10**9 * (count[t] + 5), total + 5 * len(kept))) for t in kept}
        p = {s: shares(counts[lang, s]) for s in names}
        q = shares(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in names - {s}]
            terms = [(p[s][t] - q[t], t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ordered)}
    return out


@pytest.mark.parametrize("blocks", [100_000, 40])
def test_audit_equals_counting(docs, rows, blocks, monkeypatch):
    monkeypatch.setattr(source_audit, "ROWS_IN_BLOCK", blocks)
    monkeypatch.setattr(source_audit, "CELLS", 50)
    monkeypatch.setattr(source_audit, "SLICE_BYTES", 10 * blocks)
    found = source_audit.audit_sources(docs, "lang", "source", "text", top=7, least_docs=4).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == audit(rows, 4, 7)


def plain_clusters(vectors, k, rounds):
    """k-means on Python integers."""
    kept = {key: [math.floor(1024 * x) for x in v] for key, v in vectors if v is not None and len(v) == 64
            and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda key: hashlib.sha256(f"3:{key}".encode()).hexdigest())[:k]
    places = [list(kept[key]) for key in first]

    def assign():
        return {key: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(places)) for key, v in kept.items()}
    for _ in range(rounds):
        found = assign()
        for i in range(len(places)):
            own = [kept[key] for key, (_, c) in found.items() if c == i]
            if own:
                places[i] = [sum(x) // len(own) for x in zip(*own)]
    return {key: (c, d, places[c]) for key, (d, c) in assign().items()}


def test_clusters_equal_plain_integers(spark):
    centres = RNG.normal(size=(5, 64))
    vectors = [(i, (centres[i % 5] * (1 + i % 3) + RNG.normal(size=64) * 0.3).tolist()) for i in range(200)]
    vectors += [(300 + i, vectors[7][1]) for i in range(30)]
    vectors += [(400, None), (401, []), (402, [0.5] * 63), (403, [math.nan] + [0.0] * 63), (404, [None] + [0.0] * 63),
                (405, [math.inf] * 64), (406, [0.0] * 64), (407, [-37.25] * 64)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").withColumn("distance", F.lit("x")).repartition(3)
    expected = plain_clusters(vectors, 8, 4)
    found = centroids.cluster_vectors(df, "vec_id", "embedding", k=8, rounds=4).collect()
    assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in found} == expected
    assert {r.inertia for r in found} == {sum(d for _, d, _ in expected.values())}
    assert all(r.cluster_inertia == sum(d for c, d, _ in expected.values() if c == r.cluster) for r in found)
    few = centroids.cluster_vectors(df.filter("vec_id < 3 or vec_id = 400"), "vec_id", "embedding")
    assert sorted((r.distance, r.inertia) for r in few.collect()) == [(0, 0)] * 3
    with pytest.raises(ValueError):
        centroids.cluster_vectors(df.selectExpr("vec_id", "transform(embedding, x -> x * 1e30) v"), "vec_id", "v")


def test_empty_tables_give_empty_results(docs, spark):
    none = docs.filter("false")
    assert license_scan.scan_licenses(none, ["doc_id"], "text").count() == 0
    assert source_audit.audit_sources(none, "lang", "source", "text").count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert centroids.cluster_vectors(vectors, "vec_id", "embedding").count() == 0


def test_jobs_give_the_same_as_plain_versions(spark, docs, rows, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = {r.doc_id: r for r in jobs.license_labels(spark, str(tmp_path)).collect()}
    row = labels[30]
    assert (row.n_base, row.first_word, row.last_word, row.base_labels, row.labels, row.score) == (
        4, 0, 9, "apache,gpl,mit", "apache,gpl,mit", 1.0)
    assert (labels[35].n_words, labels[35].first_word, labels[35].labels, labels[35].score) == (0, None, "", 0.0)
    assert labels[13].labels == "cc-by-nc-4.0" and labels[13].score == 1.0
    assert {tuple(r) for r in jobs.source_divergence(spark, str(tmp_path)).collect()} == audit(rows, 30)
    vectors = [(i, RNG.normal(size=64).tolist()) for i in range(40)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = plain_clusters(vectors, 8, 10)
    for r in jobs.embedding_clusters(spark, str(tmp_path)).collect():
        digest = hashlib.sha256(",".join(map(str, expected[r.vec_id][2])).encode()).hexdigest()
        assert (r.cluster, r.distance, r.centroid_sha256) == (*expected[r.vec_id][:2], digest)
