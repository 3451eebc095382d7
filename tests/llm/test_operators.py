"""Each operator against a plain Python version, on small texts made up for the tests."""

import hashlib
import os
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import (adaptive_rules, decontamination, encoding, language_model, line_dedup, mixing, near_duplicates,
                         quality_model, repeats, sharding, token_store)
from tessera.llm.components import connected_components

RNG = np.random.default_rng(4)
WORDS = ["".join(RNG.choice(list("abcdefghijklmnopé"), RNG.integers(2, 9))) for _ in range(400)]


def prose(n, seed):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def texts():
    """Prose, exact and edited copies, a shared passage, repeated words, null, empty and very long texts."""
    base = [prose(120, i) for i in range(12)]
    edited = [" ".join(w if i % 41 != k else "new" for i, w in enumerate(base[0].split())) for k in range(6)]
    passage = prose(60, 99)
    rows = [*base, base[1], base[1], *edited, *(f"{prose(20, 50 + i)} {passage} {prose(20, 70 + i)}" for i in range(5)),
            "ha " * 400, "ha " * 90 + "ho " * 90, None, "", " \n ", "one", prose(30_000, 5), "İi ΣΑΣ <|endoftext|> don't 12"]
    return {i * 3 + 1: t for i, t in enumerate(rows)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None if k % 5 == 0 else f"s{k % 3}", "xx") for k, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string").repartition(3)


def test_store_round_trip(spark, docs, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_store.write_store(docs.union(docs.filter("doc_id = 4")), str(tmp_path / "store"), "doc_id", "text", path, 1, 2000)
    rows = sorted(token_store.read_documents(spark, str(tmp_path / "store")).collect())
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, key in zip(rows, sorted([*texts, 4]), strict=True):
        ids = [*tokenizer.encode(texts[key] or "", add_special_tokens=False).ids, 1]
        assert (row.key, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (key, start, ids)
        start += len(ids)
    some = token_store.read_documents(spark, str(tmp_path / "store"), [7, 8, 10]).collect()
    assert sorted(r.key for r in some) == [7, 10]  # 8 is not in the store


def test_pilots_are_minimal_and_perfect():
    hashes = token_store.key_hashes(list(range(3000)), np.zeros(3000, np.int64))
    pilots = token_store.build_pilots(hashes)
    own = pilots[(hashes % np.uint64(len(pilots))).astype(np.int64)].astype(np.uint64)
    assert sorted(token_store._slots(hashes, own, 3000).tolist()) == list(range(3000))


def test_removed_bytes_match_brute_force(docs, texts):
    seen, expected = set(), {}
    for key, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                gone[s:s + 100] = b"\1" * 100
            seen.add(data[s:s + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[key] = (len(data), sum(gone), sum(map(bool, bytes(gone).split(b"\0"))), hashlib.sha256(kept).hexdigest())
    rows = repeats.remove_repeats(docs, "doc_id", "text").withColumn("kept", F.sha2("kept", 256)).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == expected


def test_repeats_within_each_other_give_one_run_per_text(spark):
    shared = prose(40, 31)
    rows = [(None, shared[:180]), *((k, f"{k}{k}{shared[10 * k:]}") for k in range(6)), (9, None)]
    cut = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", 100)
    found = {r.doc_id: (r.n_removed, r.n_spans) for r in cut.collect()}
    whole = len(shared.encode())
    assert found[None] == found[9] == (0, 0) and found[0] == (len(shared[:180].encode()), 1)
    assert all(found[k] == (whole - len(shared[:10 * k].encode()), 1) for k in range(1, 6))
    texts = [f"{k}{shared}{k}".encode() for k in range(5)]
    assert repeats.later_spans(texts, [(k, 7) for k in range(5)], 100) == [(k, 8, whole) for k in range(1, 5)]


def test_groups_match_all_pairs(docs, texts):
    for size in (2, 5):
        sets = {k: set(near_duplicates.shingle_set(t, size).tolist()) for k, t in texts.items()}
        group = {k: k for k in sets}
        for a in sorted(sets):
            for b in sorted(sets):
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    low, high = sorted((group[a], group[b]))
                    group = {k: low if g == high else g for k, g in group.items()}
        rows = near_duplicates.near_duplicate_groups(docs, "doc_id", "text", size).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {k: (len(sets[k]), group[k]) for k in sets}


def test_long_texts_near_the_limit_are_linked(spark):
    rows = []
    for n in (3000, 8000, 20_000):
        for step in (46, 50, 60):  # every step-th word differs
            words = prose(n, n + step).split()
            rows += [" ".join(words), " ".join(w if i % step else "new" for i, w in enumerate(words))]
    for a, b in zip(rows[::2], rows[1::2]):
        a, b = (set(near_duplicates.shingle_set(t, 5).tolist()) for t in (a, b))
        assert 0.8 <= len(a & b) / len(a | b) < 0.85
    out = near_duplicates.near_duplicate_groups(spark.createDataFrame([*enumerate(rows)], "id long, text string"), "id", "text")
    assert {r.id: r.component_id for r in out.collect()} == {i: i - i % 2 for i in range(len(rows))}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i + 1, i) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3), (130, 100)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 131)}


def test_leaks_survive_replaced_words(spark):
    item = prose(30, 7).split()
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    rows = [(1, f"{prose(40, 1)} {' '.join(item).upper()} {prose(9, 2)}"), (2, f"{prose(15, 3)}, {' '.join(changed)}"),
            (3, prose(200, 8)), (4, None), (5, ""), (6, " ".join(item[12:]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(item)), (3, "too short"), (4, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.position for r in
             decontamination.find_leaks(docs, items, "doc_id", "text", "item_id", "text").collect()}
    assert found == {(1, 1): 40, (1, 2): 40, (2, 1): 15, (2, 2): 15, (6, 1): -12, (6, 2): -12}


def test_every_allowed_replacement_leaves_a_hit(spark):
    """Items of 6 to 13 words against texts with every set of up to a fifth of their words replaced."""
    items, rows = {n: WORDS[20 * n:20 * n + n] for n in range(6, 14)}, []
    for n, words in items.items():
        for count in (n // 5, n // 5 + 1):
            rows += [(n, count, " ".join(["x1", *("zz" if i in gone else w for i, w in enumerate(words)), "x2"]))
                     for gone in combinations(range(n), count)]
    docs = spark.createDataFrame([(i, t) for i, (*_, t) in enumerate(rows)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark, "doc_id", "text", "item_id", "text").collect()}
    assert found == {(i, n) for i, (n, count, _) in enumerate(rows) if count == n // 5}


def test_texts_without_words_are_not_taken_more_often(spark):
    df = spark.createDataFrame([(i, "a" if i < 40 else "b", i % 4 * (1 if i < 40 else 300)) for i in range(80)],
                               "id long, source string, size long")
    assert mixing.mix_sources(df, "id", "source", "size").agg(F.max("copies")).first()[0] == 2


def test_large_group_near_the_limit(spark):
    """Copies of one text with some words replaced, links among which are found by comparing all pairs."""
    words, rng = prose(150, 77).split(), np.random.default_rng(8)
    texts = [" ".join("".join(rng.choice(list("xyz"), 9)) if rng.random() < share else w for w in words)
             for share in rng.uniform(0.02, 0.09, 700)]
    sets = [set(near_duplicates.shingle_set(t, 2).tolist()) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(df, "doc_id", "text", size=2).collect()}
    assert found == {i: root(i) for i in range(len(texts))} and len(set(found.values())) > 5


def test_mix_reaches_targets(spark):
    rows = [(i, None if i % 7 == 0 else f"s{i % 4}", 5 + i % 90) for i in range(3000)] + [(9999, "tiny", 10), (9998, "none", 0)]
    docs = spark.createDataFrame(rows, "id long, source string, size long")
    out = mixing.mix_sources(docs, "id", "source", "size").toPandas()
    assert len(out) == len(rows) and out.copies.between(0, 2).all()
    sums = out.assign(taken=out["size"] * out.copies).groupby("source", dropna=False).agg(
        taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert sums.target.sum() == pytest.approx(1.5 * sums["size"].sum())
    # No source misses its target by more than its largest row, of 94.
    assert (abs(sums.taken - sums.target) <= 94).all() and (sums.target <= 2 * sums["size"] + 1e-6).all()


def test_new_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(4000).union(spark.range(3)).withColumnRenamed("id", "doc_id")
    tree = sharding.balanced_tree(8)
    out = sharding.assign_shards(rows, "doc_id", tree, sharding.with_new_region(tree, 8)).toPandas()
    assert ((out.grown_shard == out.shard) | (out.grown_shard == 8)).all()
    assert out.groupby("shard").size().between(400, 600).all() and 300 < (out.grown_shard == 8).sum() < 600
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in out.groupby("shard"))


def test_common_lines_of_a_site_go(spark):
    pages = [(i, "a.org", f"menu\nonly {i}\n\nmenu") for i in range(40)] + [(50, "b.org", "menu\ntext"), (51, None, None), (52, "a.org", "")]
    out = line_dedup.drop_boilerplate(spark.createDataFrame(pages, "page_id long, host string, text string"), "host", "text")
    rows = {r.page_id: (r.text, r.n_lines, r.n_removed) for r in out.collect()}
    assert rows[3] == ("only 3", 3, 2) and rows[50] == ("menu\ntext", 2, 0) and rows[51] == (None, 0, 0) and rows[52] == ("", 0, 0)


def test_rules_spare_usual_texts_and_count_repeats(docs):
    assert adaptive_rules.text_counts("a b c a b c d\nx#\nx#")[:5] == (9, 11, 2, 1, 6)
    assert adaptive_rules.text_counts(None) == (0,) * 7
    measured = adaptive_rules.measure_texts(docs, ["doc_id", "source", "score"], "text")
    out = {r.doc_id: r.within_range for r in adaptive_rules.adaptive_verdicts(measured, "score", "source").collect()}
    assert out[1] and not out[76] and len(out) == docs.count()  # 76 repeats one word


def test_rules_hold_where_much_of_a_source_is_junk(spark):
    # Made-up counts: 40% of the large source, and of the only source of another language, are symbols, capitals or repeats.
    junk = {"symbols": (30, 0, 0), "lines": (0, 95, 0), "capitals": (0, 0, 90)}
    for kind, (symbols, lines, capitals) in junk.items():
        rows = [(lang, source, i % 5 < 2 and source == "hot", 100, 100, *((symbols, lines, 0, 100, capitals)
                 if i % 5 < 2 and source == "hot" else (0, 0, 0, 100, 3)))
                for lang, source, n in (("xx", "hot", 3000), ("xx", "a", 300), ("xx", "b", 300), ("xx", "c", 20), ("yy", "hot", 500))
                for i in range(n)]
        measured = spark.createDataFrame(rows, "lang string, source string, junk boolean, " + ", ".join(
            f"{c} long" for c in adaptive_rules.COUNTS))
        out = adaptive_rules.adaptive_verdicts(measured, "lang", "source")
        assert out.filter("within_range = junk").count() == 0, kind


def test_one_more_row_hardly_moves_the_rules(spark):
    rows = [(lang, source, 100, 1000, i % 40 * 3 if source == "odd" else 0, 0, 0, 100, 0)
            for lang, n in (("a", 199), ("b", 200), ("c", 1000)) for source, m in (("odd", n), *((f"s{k}", 200) for k in range(5))) for i in range(m)]
    measured = spark.createDataFrame(rows, "lang string, source string, " + ", ".join(f"{c} long" for c in adaptive_rules.COUNTS))
    out = adaptive_rules.adaptive_verdicts(measured, "lang", "source").filter("source = 'odd' and not within_range")
    failed = {r.lang: r["count"] for r in out.groupBy("lang").count().collect()}
    assert 0 < failed["a"] and abs(failed["a"] - failed.get("b", 0)) <= 1 and "c" not in failed


def test_rules_judge_by_what_is_usual_in_a_source(spark):
    # Made-up counts: 6% to 10% of the characters of source "code" are symbols. One text of each source has 13%.
    rows = [(source, i == 0, 100, 1000, 130 if i == 0 else (60 + i % 40) * (source == "code"), 0, 0, 100, 0)
            for source in ("code", "news") for i in range(600)]
    measured = spark.createDataFrame(rows, "source string, odd boolean, " + ", ".join(f"{c} long" for c in adaptive_rules.COUNTS))
    out = adaptive_rules.adaptive_verdicts(measured.withColumn("lang", F.lit("xx")), "lang", "source")
    assert [(r.source, r.odd) for r in out.filter("not within_range").collect()] == [("news", True)]


def test_classifier_separates_held_out_texts(spark):
    rows = [(i, prose(80, i) if i % 3 else prose(60, i) + " $$$ ### !!" * 30, 1 if i % 3 else 0) for i in range(300)]
    df = spark.createDataFrame([*rows, (900, None, None), (901, "", 1)], "id long, text string, label int")
    model = quality_model.fit_quality_model(df, df.filter("id < 200"), "id", "text", "label")
    out = quality_model.score_quality(df, "text", model).filter("id between 200 and 299").collect()
    assert all((r.score > 0.5) == (r.label == 1) for r in out)
    assert quality_model.fit_quality_model(df, df.limit(0), "id", "text", "label") is None


def test_language_model_counts_and_beats_frequency(docs, texts):
    train = docs.filter("doc_id % 2 = 1")
    counts = {}
    for key, text in texts.items():
        if key % 2:
            for w in [*(text or "").encode().lower().split(), b""]:
                counts[w] = counts.get(w, 0) + 1
    total, spread = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    for r in language_model.score_texts(docs, "doc_id", "text", train.select("text")).collect():
        words = [*(texts[r.doc_id] or "").encode().lower().split(), b""]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts.get(w, 0) + 0.1) / spread) for w in words))
        assert r.score < 0


def test_language_model_learns_order_and_is_normalised():
    # Symbol 0 is followed by 1, 1 by 2 and so on in turn; frequency alone gives each 1 in 30.
    model = language_model.LogBilinear(np.full(30, 1000))
    start = np.full(language_model.BEFORE, 30)
    line = np.concatenate([start, np.arange(30_000) % 30])
    language_model.Trainer(model, np.full(len(model.flat), 1e-6, np.float32)).learn(line)
    assert np.exp(model.log_chances(line)[1:].mean()) > 0.5
    after = [np.exp(model.log_chances(np.concatenate([start, [3, 4, 5, 6, s]]))[-1]) for s in range(30)]
    assert sum(after) == pytest.approx(1, abs=1e-4) and np.argmax(after) == 7


def test_reader_remembers_few_words_and_reads_all(monkeypatch):
    monkeypatch.setattr(language_model, "KNOWN_WORDS", 3)
    hashes = np.array([language_model.word_hash(w) for w in (b"tea", b"milk")])
    endings = np.arange(2, language_model.ENDINGS + 3)
    reader = language_model.Reader(language_model.Vocabulary(hashes, np.array([5, 4]), np.zeros(2, int), np.ones(2, bool),
                                                             np.array([0, 1]), endings, np.ones(len(endings) + 2)))
    for _ in range(2):
        words, at, place, lengths, _ = reader.read(pa.array(["some tea and milk for all", "tea or milk"]))
        assert [words[i] for i in at] == b"some tea and milk for all tea or milk".split() and lengths.tolist() == [6, 3]
        assert place[at].tolist() == [-1, 0, -1, 1, -1, -1, 0, -1, 1]
    assert len(reader.known) == 3


def test_new_words_of_a_text_are_encoded_together(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, asked = encoding.WordEncoder(path), []
    split = encoder.split
    monkeypatch.setattr(encoder, "split", SimpleNamespace(findall=lambda text: asked.append(text) or split.findall(text)))
    # Made up for the test: marks that combine, white space within words, and a special token.
    plain, odd = "It's 12 caf\u00e9s, e\u0301t\u0301 \u0301a \u03a3\u0391\u03a3 it's", "x\u00a0y \u2003 a\x1cb <|endoftext|>z new"
    for text in (plain, odd, plain + " " + odd):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        if text == plain:
            assert len(asked) == 2  # one for ASCII words and one for all others


def test_words_with_own_vectors_grow_with_the_corpus(spark):
    found = []
    for n in (50, 5000):
        texts = spark.createDataFrame([(prose(60, i),) for i in range(n)], "text string")
        counts = language_model.word_counts(texts)
        endings = np.zeros(language_model.ENDINGS + 1, np.int64)
        for r in counts.groupBy("ending").sum("count").collect():
            endings[r[0]] = r[1]
        vocabulary = language_model.learn_vocabulary(counts, endings)
        assert vocabulary.sizes.sum() == endings.sum() == n * 61
        found.append(int(vocabulary.alone.sum()))
    assert found[0] < found[1] == len(set(WORDS)) + 1


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    assert repeats.remove_repeats(none, "doc_id", "text").count() == 0
    assert near_duplicates.near_duplicate_groups(none, "doc_id", "text").count() == 0
    assert mixing.mix_sources(none.withColumn("size", F.lit(1)), "doc_id", "source", "size").count() == 0
    assert sharding.assign_shards(none.select("doc_id"), "doc_id", sharding.balanced_tree(3)).count() == 0
    assert language_model.score_texts(none, "doc_id", "text", none.select("text")).count() == 0
    assert decontamination.find_leaks(none, none, "doc_id", "text", "score", "text").count() == 0
    assert line_dedup.drop_boilerplate(none, "source", "text").count() == 0
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_store.write_store(none, str(tmp_path / "none"), "doc_id", "text", path, 1)
    assert token_store.read_documents(spark, str(tmp_path / "none")).count() == 0
