"""A quality classifier on the form of documents.

Counts of each document become a few ratios.  Random Fourier features turn
them into a space in which a linear model approximates a Gaussian-kernel one.
Every partition adds up its part of the normal equations, so ridge regression
needs one pass over all labelled rows and the driver sees only one matrix of
fixed size.  Isotonic regression on rows kept apart turns the linear scores
into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txvigil.llm.statistics import COUNTS


def ratios(counts: pd.DataFrame) -> np.ndarray:
    """The model's inputs: one row of bounded ratios for each document."""
    c = {k: counts[k].to_numpy(float) for k in COUNTS}
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.column_stack([
        np.log1p(c["n_words"]), np.log(words / lines), np.minimum(c["word_chars"] / words, 30), np.sqrt(c["n_symbols"] / chars),
        c["n_dup_lines"] / lines, c["n_repeat_words"] / words, np.log(words / np.maximum(c["n_distinct_words"], 1)),
        c["n_capitals"] / chars, c["n_letters"] / chars, c["n_digits"] / chars, np.sqrt(c["n_marks"] / chars),
    ])


@dataclass(frozen=True)
class Model:
    """Fitted parameters, a few hundred kilobytes at most."""

    mean: np.ndarray
    spread: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray  # linear scores, ascending
    chances: np.ndarray  # their calibrated probabilities, never falling

    def features(self, counts: pd.DataFrame) -> np.ndarray:
        x = np.clip((ratios(counts) - self.mean) / self.spread, -6, 6)
        return np.column_stack([np.cos(x @ self.waves + self.phases), np.ones(len(x))])

    def linear(self, counts: pd.DataFrame) -> np.ndarray:
        return self.features(counts) @ self.weights

    def score(self, counts: pd.DataFrame) -> np.ndarray:
        return np.interp(self.linear(counts), self.steps, self.chances)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest never-falling sequence (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u = blocks[-1]
            u[0], u[1], u[2] = (u[0] * u[1] + v * w) / (u[1] + w), u[1] + w, u[2] + n
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def fit_quality(labelled: DataFrame, n_features: int = 192, width: float = 3.0, ridge: float = 1e-3, seed: int = 7) -> Model:
    """Fit on all rows of ``labelled``: the counts of documents and ``label``
    (0 or 1; a null label is left out).

    A fifth of the rows, chosen by a hash of their counts, calibrates the
    scores.  Without any labelled row every score is 0.5.
    """
    rows = labelled.where(F.col("label").isNotNull()).select(*COUNTS, F.col("label").cast("double").alias("label"))
    part = F.pmod(F.xxhash64(*COUNTS), F.lit(5))
    rng = np.random.default_rng(seed)
    n_inputs = ratios(pd.DataFrame({c: [0] for c in COUNTS})).shape[1]

    def sums(frames: Iterator[pd.DataFrame], rows_of) -> Iterator[pd.DataFrame]:
        total = None
        for frame in frames:
            if len(frame):
                x = rows_of(frame)
                total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    def summed(df: DataFrame, rows_of, size: int) -> np.ndarray:
        out = np.zeros(size * size)
        for r in df.mapInPandas(lambda frames: sums(frames, rows_of), "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect():
            out[r.cell] = r.value
        return out.reshape(size, size)

    moments = summed(rows, lambda f: np.column_stack([ratios(f), np.ones(len(f))]), n_inputs + 1)
    n = max(moments[-1, -1], 1)
    mean = moments[-1, :-1] / n
    spread = np.sqrt(np.maximum(np.diag(moments)[:-1] / n - mean**2, 1e-6))
    blank = Model(mean, spread, rng.normal(size=(n_inputs, n_features)) / width, rng.uniform(0, 2 * np.pi, n_features), np.zeros(n_features + 1), np.zeros(1), np.full(1, 0.5))
    size = n_features + 2
    normal = summed(rows.where(part != 0), lambda f: np.column_stack([blank.features(f), f["label"]]), size)
    if normal[-2, -2] == 0:
        return blank
    left = normal[:-1, :-1] + ridge * normal[-2, -2] * np.diag([*np.ones(n_features), 0]) / n_features
    model = Model(mean, spread, blank.waves, blank.phases, np.linalg.lstsq(left, normal[:-1, -1], rcond=None)[0], blank.steps, blank.chances)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield pd.DataFrame({"step": np.round(np.clip(model.linear(f), -1, 2) * 256).astype(int), "label": f["label"]})

    seen = rows.where(part == 0).mapInPandas(place, "step int, label double").groupBy("step").agg(F.count("label").alias("n"), F.sum("label").alias("good")).orderBy("step").toPandas()
    if not len(seen):
        return Model(mean, spread, model.waves, model.phases, model.weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    n_seen = seen["n"].to_numpy(float)
    return Model(mean, spread, model.waves, model.phases, model.weights, seen["step"].to_numpy() / 256, np.clip(isotonic(seen["good"] / n_seen, n_seen), 0, 1))


def quality_score(model: Model) -> Column:
    """The probability of label 1 for a row that has the counts of a text."""

    @F.pandas_udf("double")
    def score(counts: pd.DataFrame) -> pd.Series:
        return pd.Series(model.score(counts))

    return score(F.struct(*COUNTS))
