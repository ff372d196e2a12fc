"""A trained quality score of documents: random Fourier features, ridge regression, isotonic calibration.

A text is described by a few shares and sizes. Cosines of random projections of these
statistics (Rahimi and Recht, 2007) stand in for a Gaussian kernel, so a linear model
on them is a kernel model. Its normal equations are sums over documents: each task
adds up its own, Spark adds the tasks' sums, and the driver solves one small system.
Scores are then calibrated by a non-decreasing curve fitted to other labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from factloom.llm.flat import buffers, text_slices, word_borders, word_hashes
from factloom.llm.sums import sum_arrays
from factloom.session import staged

# Kinds of characters whose share of a text is a statistic.
CHARACTERS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"#*$%&|<>@~^=_+/\\{}[]`",
    "marks": b"!?",
    "stops": b".,;:'\"()-",
    "breaks": b"\n",
    "beyond_ascii": bytes(range(128, 256)),
}
STATISTICS = ("words", "word_length", "same_as_last", "same_as_second_last", *CHARACTERS)
FEATURES = 200  # random features of the model
WIDTH = 3.0  # of the Gaussian kernel, in standard deviations of the statistics
RIDGE = 1e-3  # per labelled document
BINS = 1000  # of raw scores, for calibration


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; all zero for a null or empty text."""
    data, at = buffers(texts)
    starts, ends = word_borders(data, at)
    words, first = word_hashes(data, starts, ends), np.searchsorted(starts, at)

    def per_text(flags: np.ndarray, borders: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[borders])

    def same_as(back: int) -> np.ndarray:
        equal = np.zeros(len(words), bool)
        equal[back:] = words[back:] == words[:-back]
        return per_text(equal, first)

    n, size = np.maximum(np.diff(first), 1), np.maximum(np.diff(at), 1)
    kinds = [per_text(np.isin(data, np.frombuffer(c, np.uint8)), at) / size for c in CHARACTERS.values()]
    return np.column_stack([np.log1p(np.diff(first)), per_text(np.ones(len(data)), at) / n / 10,
                            same_as(1) / n, same_as(2) / n, *kinds])


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def describe(text: Column) -> Column:
    """The statistics of a text as an array."""
    @arrow_udf("array<double>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.concatenate([np.zeros((0, len(STATISTICS))), *(text_statistics(t) for _, t in text_slices(texts))])
            yield pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(STATISTICS), rows.ravel())

    return run(text)


@dataclass
class QualityModel:
    """A fitted model: how to scale the statistics, the weights of the features, and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, and a constant."""
        rng = np.random.default_rng(7)
        directions = rng.normal(0, 1 / WIDTH, (x.shape[1], FEATURES))
        shifts = rng.uniform(0, 2 * np.pi, FEATURES)
        waves = np.cos((x - self.mean) / self.scale @ directions + shifts) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(x))])

    def raw_score(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label 1."""
        return np.interp(self.raw_score(x), self.raw, self.calibrated)


def _summed(rows: DataFrame, add) -> np.ndarray:
    """Sum of ``add(statistics, labels)``, a flat array, over all rows; empty without rows."""
    total = sum_arrays(rows.select("statistics", "label"), lambda batch: add(
        _matrix(batch["statistics"]), batch["label"].to_numpy(zero_copy_only=False).astype(float)))
    return np.zeros(0) if total is None else total


def non_decreasing(means: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing values closest to ``means`` by weighted squares (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for mean, weight in zip(means, weights):
        blocks.append([mean, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            m, w, n = blocks.pop()
            last = blocks[-1]
            blocks[-1] = [(last[0] * last[1] + m * w) / (last[1] + w), last[1] + w, last[2] + n]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def fit(labelled: DataFrame) -> QualityModel:
    """Fit a model to rows of ``statistics``, ``label`` (0 or 1) and ``calibrate``.

    Rows with ``calibrate`` shape the calibration curve, the others the regression.
    Without labels, or with one label only, every score is the share of label 1 with
    half a document of either label added.
    """
    train, rest = labelled.where("NOT calibrate"), labelled.where("calibrate")
    d = len(STATISTICS)
    sums = _summed(train, lambda x, y: np.concatenate([x.sum(0), (x * x).sum(0), [len(x), y.sum()]]))
    if not len(sums) or sums[-1] in (0, sums[-2]):
        share = (0.5 + (sums[-1] if len(sums) else 0)) / (1 + (sums[-2] if len(sums) else 0))
        return QualityModel(np.zeros(d), np.ones(d), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, share))
    n = sums[-2]
    mean = sums[:d] / n
    spread = np.sqrt(np.maximum(sums[d:2 * d] / n - mean ** 2, 0))
    model = QualityModel(mean, np.where(spread > 1e-9, spread, 1), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.concatenate([(z.T @ z).ravel(), z.T @ y])

    flat, size = _summed(train, equations), FEATURES + 1
    model.weights = np.linalg.solve(flat[:size * size].reshape(size, size) + RIDGE * n * np.eye(size), flat[size * size:])

    def histogram(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        at = np.clip(model.raw_score(x) * BINS, 0, BINS).astype(int)
        return np.concatenate([np.bincount(at, minlength=BINS + 1), np.bincount(at, y, BINS + 1)])

    counts = _summed(rest, histogram)
    if not len(counts):
        model.raw, model.calibrated = np.array([0.0, 1.0]), np.array([0.0, 1.0])
        return model
    total, good = counts[:BINS + 1], counts[BINS + 1:]
    used = total > 0
    model.raw = (np.flatnonzero(used) + 0.5) / BINS
    # Half a document at either end keeps probabilities off 0 and 1 and scores apart.
    curve = non_decreasing(good[used] / total[used], total[used])
    model.calibrated = 0.98 * np.clip(curve, 0, 1) + 0.02 * np.clip(model.raw, 0, 1)
    return model


def score_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document: ``doc_id, held_out, score, predicted``.

    A fifth of the documents, by a checksum of the id, is held out: their labels are
    never used. ``score`` is the estimated probability of label 1 and depends on the
    text alone. One row per input row. A null text scores like an empty one; a null id
    is held out.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    described = staged(documents.select("doc_id", describe(F.col("text")).alias("statistics")), "quality-features")
    marks = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("label"))
    # The next fold calibrates.
    model = fit(described.where(fold != 0).join(marks, "doc_id").withColumn("calibrate", fold == 1))

    @arrow_udf("double")
    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(model.score(_matrix(statistics)))

    return (described.select("doc_id", F.coalesce(fold == 0, F.lit(True)).alias("held_out"), score("statistics").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
