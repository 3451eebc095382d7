"""How far the sources of each language differ in the words they use.

Terms are counted by sorting, not by hashing: the texts of a task stay in
their Arrow buffer, every place where a term starts becomes a pointer, and a
multikey quicksort puts pointers to equal terms side by side. Each run of equal
terms gives the number of occurrences and of documents in one source. The runs
of all tasks are then added up by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.session import cut_lineage

# Bytes of terms: ASCII letters and everything beyond ASCII.
IN_TERM = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
LETTER = 8  # bytes compared at a time
LEFT_BYTES = np.array([2**64 - 2**(8 * (LETTER - n)) for n in range(LETTER + 1)], np.uint64)  # masks for the first n
SLICE_BYTES = 6_000_000  # of text sorted at once, unless one text is longer
ROWS_IN_BLOCK = 100_000  # term counts that one task compares between sources, about
CELLS = 2_000_000  # of a matrix of terms and sources held at once


def term_pointers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each term starts in ``data``, its length in bytes and the number of its text.

    Text ``i`` lies between ``offsets[i]`` and ``offsets[i + 1]``; terms never reach over the end of one.
    """
    inside, edge = np.zeros(len(data) + 2, bool), np.zeros(len(data) + 1, bool)
    inside[1:-1] = IN_TERM[data]
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    return starts, ends - starts, np.searchsorted(offsets, starts, side="right") - 1


def sort_pointers(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts equal terms of equal groups side by side, and where each run of them begins.

    A multikey quicksort with letters of eight bytes: pointers are sorted by
    group, then run by run by the next letter, until a run holds one pointer or its
    terms end. Equal terms keep their order. ``data`` ends in eight zero bytes.
    """
    order = np.argsort(groups, kind="stable")
    run = np.searchsorted(groups[order], groups[order])  # the position where the run of each position begins
    letters = np.ndarray(len(data) - LETTER + 1, ">u8", data, strides=(1,))
    active, depth = np.arange(len(order)), 0
    while len(active):
        pointers = order[active]
        left = np.clip(lengths[pointers] - depth, 0, LETTER)
        letter = letters[starts[pointers] + depth].astype(np.uint64) & LEFT_BYTES[left]
        by_letter = np.lexsort((letter, run[active]))
        old, letter = run[active], letter[by_letter]
        order[active] = pointers[by_letter]
        begins = np.ones(len(active) + 1, bool)
        begins[1:-1] = (old[1:] != old[:-1]) | (letter[1:] != letter[:-1])
        run[active] = active[np.maximum.accumulate(np.where(begins[:-1], np.arange(len(active)), 0))]
        active = active[(left[by_letter] == LETTER) & ~(begins[:-1] & begins[1:])]
        depth += LETTER
    return order, np.flatnonzero(run == np.arange(len(run)))


def _slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The strings at ``starts`` as an Arrow array."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pa.Array.from_buffers(pa.large_string(), len(starts), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[places])]).cast(pa.string())


def _sortable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``SLICE_BYTES`` of the last column, which bounds the pointers in memory."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(batch.num_columns - 1)).to_numpy(), dtype=np.int64)
        cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1] + 1, SLICE_BYTES)), len(ends)))
        for low, high in zip(np.append(0, cuts), cuts):
            if low < high:
                yield batch.slice(low, high - low)


def count_terms(docs: DataFrame, language: str, source: str, text: str) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and documents ``n_docs`` in each source.

    Each source also has a row for the term '', with ``n`` 0, so that sources without terms are there too.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sortable(batches):
            texts = batch.column(2).cast(pa.large_string())
            names = pa.StructArray.from_arrays([batch.column(0), batch.column(1)], ["lang", "source"])
            languages, sources = (names.field(i).dictionary_encode() for i in (0, 1))
            codes = languages.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            _, examples, groups = np.unique(codes, return_index=True, return_inverse=True)
            offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
            raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
            data = np.concatenate([LOWER[raw], np.zeros(LETTER, np.uint8)])
            starts, lengths, rows = term_pointers(data[:-LETTER], offsets - offsets[0])
            order, begins = sort_pointers(data, starts, lengths, groups[rows])
            fresh = np.ones(len(order), bool)
            fresh[1:] = rows[order][1:] != rows[order][:-1]
            fresh[begins] = True
            first = order[begins]
            n = np.diff(np.append(begins, len(order)))
            n_docs = np.add.reduceat(fresh, begins, dtype=np.int64) if len(begins) else n
            of = names.take(pa.array(np.concatenate([examples, rows[first]])))
            terms = pa.concat_arrays([pa.array([""] * len(examples)), _slices(data, starts[first], lengths[first])])
            counts = [pa.array(np.concatenate([np.zeros(len(examples), np.int64), c])) for c in (n, n_docs)]
            yield pa.RecordBatch.from_arrays([*of.flatten(), terms, *counts],
                                             ["lang", "source", "term", "n", "n_docs"])

    filled = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(f"c{i}") for i, c in enumerate((language, source, text))])
    return (filled.mapInArrow(count, "lang string, source string, term string, n long, n_docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")))


def _share(n: Column, total: Column, terms: Column, smooth: int, unit: int) -> Column:
    """``1 + floor(unit * (n + smooth) / (total + smooth * terms))`` in whole numbers of any size; null without terms."""
    wide = [c.cast("decimal(20,0)") for c in (F.lit(unit), n + smooth, total + smooth * terms)]
    return F.when(terms > 0, F.call_function("div", wide[0] * wide[1], wide[2]) + 1)


def term_shares(docs: DataFrame, language: str, source: str, text: str, least_docs: int = 30, smooth: int = 5,
                unit: int = 1_000_000_000) -> DataFrame:
    """The smoothed share ``p`` of each term in each source that has it, beside its language's share ``q``.

    Columns ``lang, source, term, p, q``, and ``zero``, the share of any kept
    term that the source lacks. Terms in fewer than ``least_docs`` documents of a
    language are left out of it. Each source has a row with the term '' and null
    shares, where ``n_terms`` is the number of terms kept in the language.
    """
    of_term = Window.partitionBy("lang", "term")
    kept = cut_lineage(count_terms(docs, language, source, text)
                       .select("lang", "source", "term", "n", F.sum("n").over(of_term).alias("lang_n"),
                               F.sum("n_docs").over(of_term).alias("lang_docs"), F.min("source").over(of_term).alias("first"))
                       .filter((F.col("lang_docs") >= least_docs) | (F.col("term") == ""))
                       .select("lang", "source", "term", "n", "lang_n", (
                           (F.col("term") != "") & (F.col("source") == F.col("first"))).cast("long").alias("one")))
    sources = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum("one").alias("ones"))
    languages = sources.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.sum("ones").alias("n_terms"))
    totals = sources.join(languages, "lang").select("lang", "source", "total", "lang_total", "n_terms")
    has = F.col("term") != ""
    return kept.join(totals, ["lang", "source"]).select(
        "lang", "source", "term", "n_terms",
        F.when(has, _share(F.col("n"), F.col("total"), F.col("n_terms"), smooth, unit)).alias("p"),
        F.when(has, _share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"), smooth, unit)).alias("q"),
        _share(F.lit(0), F.col("total"), F.col("n_terms"), smooth, unit).alias("zero"))


def source_distances(shares: DataFrame) -> DataFrame:
    """The summed difference of all term shares for each two sources of a language: ``lang, source, other, distance``.

    Terms are dealt into blocks. A task lays the shares of a block out as a
    matrix of terms and sources, some terms at a time, and adds the differences of
    each two sources; Spark adds up the blocks. Each pair of sources comes in both orders.
    """
    blocks = shares.count() // ROWS_IN_BLOCK + 1
    dealt = shares.select("lang", "source", "term", "p", "zero", F.explode(F.when(
        F.col("term") == "", F.sequence(F.lit(0), F.lit(blocks - 1))).otherwise(
        F.array(F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int")))).alias("block"))

    def compare(block: pa.Table) -> pa.Table:
        data = block.select(["source", "term", "p", "zero"]).to_pandas()
        marks = data[data.term == ""]
        names, zeros = marks.source.to_numpy(), marks.zero.fillna(0).to_numpy(np.int64)
        cells = data[data.term != ""]
        term, terms = pd.factorize(cells.term)
        column = pd.Index(names).get_indexer(cells.source)
        order = np.argsort(term, kind="stable")
        term, column, p = term[order], column[order], cells.p.to_numpy(np.int64)[order]
        total, step = np.zeros((len(names), len(names)), np.int64), max(1, CELLS // max(1, len(names)))
        for low in range(0, len(terms), step):
            some = slice(*np.searchsorted(term, [low, low + step]))
            matrix = np.repeat(zeros[:, None], min(step, len(terms) - low), axis=1)
            matrix[column[some], term[some] - low] = p[some]
            for i, row in enumerate(matrix):
                total[i] += np.abs(matrix - row).sum(axis=1)
        i, j = np.nonzero(~np.eye(len(names), dtype=bool))
        return pa.table({"lang": pa.array([block["lang"][0].as_py()] * len(i), pa.string()), "source": pa.array(names[i], pa.string()),
                         "other": pa.array(names[j], pa.string()), "distance": pa.array(total[i, j])})

    return (dealt.groupBy("lang", "block").applyInArrow(compare, "lang string, source string, other string, distance long")
            .groupBy("lang", "source", "other").agg(F.sum("distance").alias("distance")))


def audit_sources(docs: DataFrame, language: str, source: str, text: str, top: int = 50, least_docs: int = 30,
                  smooth: int = 5, unit: int = 1_000_000_000) -> DataFrame:
    """Each source's distance to the other sources of its language, and the terms it uses more than the language does.

    A term is a run of ASCII letters, lower-cased, and characters beyond ASCII;
    terms in ``least_docs`` documents of a language count. Its share in a source is
    ``1 + floor(unit * (n + smooth) / (N + smooth * V))``, with ``n`` occurrences
    there, ``N`` of all ``V`` terms. Rows have ``lang, source, part, item, value,
    rank``: part ``pair`` has all other sources of the language, with the summed
    difference of shares; part ``term`` has the ``top`` terms of the source whose
    share exceeds the language's, with the excess. Ranks follow falling values,
    then rising items in byte order.

    Nulls in any column count as ''. Repeated rows count each time. Sources
    without terms are compared too; where a language keeps no terms, all its
    distances are 0. An empty table gives an empty result.
    """
    shares = cut_lineage(term_shares(docs, language, source, text, least_docs, smooth, unit))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = source_distances(shares).select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"),
                                            F.col("distance").alias("value"))
    terms = shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                          (F.col("p") - F.col("q")).cast("long").alias("value"))
    return pairs.withColumn("rank", ranked).unionByName(terms.withColumn("rank", ranked).filter(F.col("rank") <= top))
