"""Quality rules whose thresholds follow each language and source.

A fixed cut-off for, say, symbols per word is too strict for one source and
too lax for another. Here every measure of every group is summarised in a
quantile sketch, built where the rows lie; a language's sketch takes equally
many values from each of its sources. A document fails where it has enough
text to show that it lies far outside its group's usual range. Much junk widens a source's own range, so
the other sources of the language bound it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
UPPER = bytes(range(65, 91))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper")
# Measures, each the share of one count in another, how many of these come together at least, and a share that is
# junk in any source. Words repeat in two windows of three at least.
MEASURES = {"symbols": ("n_symbols", "word_chars", 1, 0.25), "repeated_lines": ("n_dup_lines", "n_lines", 1, 0.9),
            "repeated_words": ("n_repeat_words", "n_words", 6, 0.9), "capitals": ("n_upper", "word_chars", 1, 0.8)}
RANKS = [(i + 0.5) / 20 for i in range(20)]  # of the values that each source gives to its language's sketch


def text_counts(text: str | None) -> tuple[int, ...]:
    """``COUNTS`` of one text; all 0 for null.

    Words are separated by ASCII white space. ``n_repeat_words`` counts the
    words inside three-word windows that occur at least twice in the text.
    """
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    grams = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(grams)) < len(grams):
        seen, covered = Counter(grams), 0
        for i, gram in enumerate(grams):
            if seen[gram] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return (len(words), len(text) - (len(data) - len(data.translate(None, SPACES))),
            len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated, len(lines),
            len(data) - len(data.translate(None, UPPER)))


def measure_texts(docs: DataFrame, keep: list[str], text: str) -> DataFrame:
    """The columns ``keep`` and the ``COUNTS`` of each whole text."""
    rows = docs.select(*keep, F.col(text).alias("_text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]),
                        *(f"{c} long" for c in COUNTS)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [text_counts(t.as_py()) for t in batch.column(len(keep))]
            columns = [pa.array(c, pa.int64()) for c in zip(*counts)] if counts else [pa.array([], pa.int64())] * len(COUNTS)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*keep, *COUNTS])
    return rows.mapInArrow(measure, schema)


def adaptive_verdicts(measured: DataFrame, language: str, source: str, spread: float = 3.0,
                      few: int = 100, many: int = 400, most: float = 2.0, slack: float = 0.05, doubt: float = 3.0) -> DataFrame:
    """Add ``within_range``: false where a measure is far above its language and source's usual values.

    The limit is the group's 75% quantile plus ``spread`` times the distance
    between its 25% and 75% quantiles and ``slack``. It is at most ``most`` times
    the limit that the language's sources give together, each with equal weight.
    A share in a short text says little, so it is the lower end of the share's
    confidence interval, ``doubt`` standard errors wide on each side, that must
    not pass the limit. Shares above the last value in ``MEASURES`` always fail. Groups of up to
    ``few`` rows use their language's limit, and those of ``many`` or more their
    own; between, the weight of their own grows with each row. Nulls in either column form groups of their
    own. Rows without words measure 0 everywhere and are within range.
    """
    shares = {m: F.when(F.col(total) > 0, F.col(part) / F.col(total)).otherwise(0.0)
              for m, (part, total, *_) in MEASURES.items()}
    rows = measured.select("*", F.struct(F.col(language).alias("l")).alias("_language"),
                           F.struct(F.col(language).alias("l"), F.col(source).alias("s")).alias("_group"),
                           *[s.alias(f"_{m}") for m, s in shares.items()])
    groups = rows.groupBy("_language", "_group").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.kll_sketch_agg_double(f"_{m}").alias(f"_{m}") for m in MEASURES])
    ranks = F.array(*map(F.lit, RANKS))
    even = groups.select("_language", F.explode(F.arrays_zip(
        *[F.kll_sketch_get_quantile_double(f"_{m}", ranks).alias(m) for m in MEASURES])).alias("_at"))
    whole = even.groupBy("_language").agg(
        *[F.kll_sketch_agg_double(F.col("_at").getField(m)).alias(f"_{m}_all") for m in MEASURES])

    weight = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (F.col("_rows") - few) / (many - few)))

    def limit(m: str):
        def above(sketch):
            low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
            return high + spread * (high - low) + slack
        usual = above(F.col(f"_{m}_all"))
        own = F.least(above(F.col(f"_{m}")), most * usual)
        return (usual + weight * (own - usual)).alias(f"_{m}_limit")

    def at_least(m: str):
        """The lower end of Wilson's interval for the share."""
        share, n, z = F.col(f"_{m}"), F.greatest(F.col(MEASURES[m][1]), F.lit(1)) / MEASURES[m][2], doubt
        return (share + z * z / (2 * n) - z * F.sqrt(share * (1 - share) / n + z * z / (4 * n * n))) / (1 + z * z / n)
    limits = groups.join(whole, "_language").select("_group", *[limit(m) for m in MEASURES])
    within = F.lit(True)
    for m in MEASURES:
        within = within & (at_least(m) <= F.col(f"_{m}_limit")) & (F.col(f"_{m}") <= MEASURES[m][3])
    return rows.join(limits, "_group").select(*[F.col(f"`{c}`") for c in measured.columns], within.alias("within_range"))
