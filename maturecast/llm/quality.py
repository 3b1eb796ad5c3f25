"""Quality rules: fixed limits, and robust outliers among documents of one language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from maturecast.llm.tables import free_name, small_side
from maturecast.llm.words import SPACE, slices, split_words, text_bytes, windows

#: Statistics that describe a document, each with the least standard deviation it is given.
STATISTICS = {"word_length": 0.5, "symbol_rate": 0.15, "capital_share": 0.06, "mark_rate": 0.12, "repeat_share": 0.12}
#: Words of average text mixed into each document's statistics, so that short documents do not stray by chance.
_PRIOR_WORDS = 20
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SYMBOLS, _CAPITALS, _MARKS = (np.isin(np.arange(256), list(chars)) for chars in (b"#*$%&|<>", bytes(range(65, 91)), b"!?:;\"'()[]{}/\\=+_~^@`"))


def _repeat_words(words, width: int) -> np.ndarray:
    """For each text, how many of its words lie in a run of ``width`` words that it has twice or more."""
    hashes, first = windows(words, width)
    text = words.owners[first]
    order = np.lexsort((hashes, text))
    same = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    again = np.zeros(len(hashes), dtype=bool)
    again[order[1:]] |= same
    again[order[:-1]] |= same
    edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(edges, first[again], 1)
    np.add.at(edges, first[again] + width, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edges)[:-1] > 0)])
    return covered[words.offsets[1:]] - covered[words.offsets[:-1]]


def _dup_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, limit=2_000_000):  # the counts below take many arrays as long as the text
        column = part.column("text")
        data, edges = text_bytes(column)
        words = split_words(column)

        def total(marked: np.ndarray, edges: np.ndarray = edges) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(marked)])
            return sums[edges[1:]] - sums[edges[:-1]]

        n = np.diff(words.offsets)
        chars = total(~SPACE[data] & ((data & 0xC0) != 0x80))
        symbols, repeats = total(_SYMBOLS[data]), _repeat_words(words, 8)
        lines = np.array([_dup_lines(text) for text in column.to_pylist()], dtype=np.int64)
        weight = n / (n + _PRIOR_WORDS)
        each = np.maximum(n, 1)
        stats = [
            5 + weight * (chars / each - 5),
            weight * np.log1p(10 * symbols / each),
            weight * total(_CAPITALS[data]) / np.maximum(chars, 1),
            weight * np.log1p(total(_MARKS[data]) / each),
            weight * repeats / each,
        ]
        counts = [n, chars, symbols, lines, repeats]
        names = [c for c in part.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(part.column(c) for c in names), *(pa.array(c, pa.int64()) for c in counts), *(pa.array(s, pa.float64()) for s in stats)],
            [*names, *_COUNTS, *STATISTICS],
        )


def _estimate(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Row count, sums and sums of products of the statistics of each group: all that a mean and a covariance need."""
    names = list(STATISTICS)
    sums = F.array(*(F.sum(a) for a in names))
    products = F.array(*(F.sum(F.col(a) * F.col(b)) for a in names for b in names))
    return rows.groupBy(*keys).agg(F.count("*").cast("double").alias("rows"), sums.alias("sums"), products.alias("products"))


def _fit(keys: list[str], prior: pd.DataFrame, weight: float):
    """Turn sums into a centre, an inverse covariance and its log determinant, with ``weight`` rows of the language's estimate."""
    least, p = np.array(list(STATISTICS.values())), len(STATISTICS)
    known = {row.lang: (np.array(row.centre), np.array(row.spread).reshape(p, p)) for row in prior.itertuples()} if prior is not None else {}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            fitted = []
            for row in frame.itertuples():
                sums, products, n = np.array(row.sums), np.array(row.products).reshape(p, p), row.rows
                mean = sums / n
                spread = products / n - np.outer(mean, mean)
                if row.lang in known:
                    centre, base = known[row.lang]
                    share = weight / (n + weight)
                    shift = mean - centre
                    spread = (1 - share) * spread + share * base + share * (1 - share) * np.outer(shift, shift)
                    mean = mean - share * shift
                scaled = spread + np.diag(np.maximum(least**2 - np.diag(spread), 0))
                fitted.append((mean.tolist(), spread.ravel().tolist(), np.linalg.inv(scaled).ravel().tolist(), float(np.linalg.slogdet(scaled)[1])))
            out = pd.DataFrame(fitted, columns=["centre", "spread", "inverse", "volume"])
            yield pd.concat([frame[keys].reset_index(drop=True), out], axis=1)

    return run


def _distance(centre: str = "centre", inverse: str = "inverse"):
    """Squared Mahalanobis distance of a row's statistics from its group's centre."""
    names = list(STATISTICS)
    gaps = [F.col(name) - F.get(centre, F.lit(i)) for i, name in enumerate(names)]
    terms = [F.get(inverse, F.lit(i * len(names) + j)) * a * b for i, a in enumerate(gaps) for j, b in enumerate(gaps)]
    return sum(terms[1:], terms[0])


def minimum_covariance(rows: DataFrame, keys: list[str], share: float = 0.75, prior: pd.DataFrame | None = None, weight: float = 50) -> DataFrame:
    """Minimum-covariance-determinant estimate of the statistics of each group of ``rows``.

    Starts from the rows whose every statistic is near the group's median, then
    repeats concentration steps: fit, measure all rows, keep the ``share`` nearest.
    Each step can only shrink the determinant; it ends when none shrinks by a thousandth.
    All steps are sums over all rows, so a group is never gathered in one task.
    Returns keys, centre, spread, inverse and volume.
    """
    types = ", ".join(f"{k} string" for k in keys)
    schema = f"{types}, centre array<double>, spread array<double>, inverse array<double>, volume double"
    def on(a: str, b: str) -> list:
        return [F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}")) for k in keys]
    middle = rows.groupBy(*keys).agg(*(F.percentile_approx(s, 0.5).alias(f"_{s}") for s in STATISTICS))
    off = F.greatest(*(F.abs(F.col(s) - F.col(f"_{s}")) / least for s, least in STATISTICS.items()))
    measured = rows.alias("r").join(small_side(middle.checkpoint()).alias("m"), on("r", "m")).select("r.*", off.alias("_off"))
    volume = None
    while True:
        limits = measured.groupBy(*keys).agg(F.percentile_approx("_off", share).alias("_limit"))
        nearest = measured.alias("r").join(small_side(limits.checkpoint()).alias("l"), on("r", "l")).filter("_off <= _limit").select("r.*")
        fits = _estimate(nearest, keys).mapInPandas(_fit(keys, prior, weight), schema).checkpoint()
        now = fits.agg(F.sum("volume")).first()[0]
        if now is None or (volume is not None and now > volume - 1e-3):
            return fits
        volume = now
        measured = rows.alias("r").join(small_side(fits).alias("f"), on("r", "f")).select("r.*", _distance().alias("_off"))


def judge_quality(docs: DataFrame, cutoff: float = 40.0) -> DataFrame:
    """Judge every document of ``docs`` (doc_id, text, lang, source).

    The base rules reject documents of fewer than 20 words, and those with over 30 %
    of their words in runs of 8 that the document repeats. Others are rejected if their
    statistics (STATISTICS) lie at a squared Mahalanobis distance above ``cutoff`` from
    the bulk of their language and source. Its estimate leans on the language's by
    fifty rows, so small sources are judged by their language. Languages are few and
    their estimates pass through the driver; those of sources stay distributed.

    Returns, per row, doc_id, row_key, the counts of the base rules, base_failed,
    distance and kept. Null text has no words and fails; null languages and sources form
    groups of their own.
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "lang", "source", "text").alias("row_key"), F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"), "text")
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    stats = ", ".join(f"{s} double" for s in STATISTICS)
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    rows = keyed.mapInArrow(_measure, f"doc_id {doc_id}, row_key long, lang string, source string, {counts}, {stats}").checkpoint()
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    sound = rows.filter("not base_failed")
    languages = minimum_covariance(sound, ["lang"]).toPandas()
    fits = minimum_covariance(sound, ["lang", "source"], prior=languages)
    same = F.col("r.lang").eqNullSafe(F.col("f.lang")) & F.col("r.source").eqNullSafe(F.col("f.source"))
    judged = rows.alias("r").join(small_side(fits).alias("f"), same, "left").withColumn("distance", _distance())
    return judged.select("doc_id", "row_key", *_COUNTS, "base_failed", "distance", (~F.col("base_failed") & (F.col("distance") <= cutoff)).alias("kept"))


def keep_quality(docs: DataFrame, cutoff: float = 40.0) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns.

    Null texts go, as they have no words; equal rows stay or go together.
    """
    key = free_name(docs, "row_key")
    good = judge_quality(docs, cutoff).filter("kept").select(F.col("row_key").alias(key)).distinct()
    return docs.withColumn(key, F.xxhash64("doc_id", "lang", "source", "text")).join(good, key, "left_semi").select(docs.columns)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of each document."""
    return judge_quality(spark.read.parquet(f"{source_dir}/documents.parquet")).drop("row_key")
