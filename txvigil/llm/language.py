"""Language identification from the letters inside words.

Short byte sequences of a text's words are hashed to a fixed number of
buckets.  Each bucket has an embedding; a linear softmax over the average
embedding of a text predicts its language.  Because averaging and the softmax's
input are both linear, prediction adds up one row of scores for each sequence,
for a whole batch of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txvigil.llm.store import text_batches
from txvigil.llm.text import Texts

UNKNOWN = "und"
LENGTHS = (2, 3, 4)
BITS = 15
BATCH = 1 << 20  # bytes of text at a time; hashing needs about seventy times as much memory
_LETTER = regex.compile(r"\p{L}")
_FOLD = np.full(256, 32, np.uint8)  # small letters, wide characters, else a space
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def subwords(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: where in the batch's bytes its sequences start, and
    their buckets.  A sequence may begin or end with the space around a word,
    but not reach over one."""
    data = np.concatenate([[32], _FOLD[texts.data]]).astype(np.uint32)
    space = data == 32
    for n in LENGTHS:
        m = len(data) - n + 1
        if m <= 0:
            continue
        packed = np.full(m, n * 0x01000193, np.uint32)
        for k in range(n):
            packed = (packed ^ data[k : k + m]) * np.uint32(0x9E3779B1)
            packed ^= packed >> np.uint32(15)
        inside = ~(space[:m] & space[1 : m + 1])
        for k in range(1, n - 1):
            inside &= ~space[k : k + m]
        at = np.flatnonzero(inside)
        yield at, packed[at] >> np.uint32(32 - BITS)


def totals(values: np.ndarray, at: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``values`` (rows placed at ``at``) between neighbouring ``bounds``."""
    cut = np.searchsorted(at, bounds)
    out = np.add.reduceat(np.concatenate([values, np.zeros((1, *values.shape[1:]), values.dtype)]), cut[:-1], axis=0)
    out[cut[:-1] == cut[1:]] = 0
    return out


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # bucket x language: embedding times softmax weights
    bias: np.ndarray
    sharpness: float
    least: float  # below this probability a prediction is rejected

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language, its probability and whether it is accepted."""
        texts = Texts.of(column)
        total, n = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for at, buckets in subwords(texts):
            total += totals(self.scores[buckets], at, texts.bounds)
            n += np.diff(np.searchsorted(at, texts.bounds))
        chances = softmax((total / np.maximum(n, 1)[:, None] + self.bias) * self.sharpness)
        best = chances.argmax(axis=1)
        lettered = texts.count(_FOLD[texts.data] != 32) > 0
        plain = texts.count((_FOLD[texts.data] != 32) & (texts.data < 128)) > 0
        for i in np.flatnonzero(lettered & ~plain):
            lettered[i] = bool(_LETTER.search(column[int(i)].as_py()))
        score = np.where(lettered, chances[np.arange(len(best)), best], 0.0)
        names = np.where(lettered, np.array(self.languages, object)[best], UNKNOWN)
        return names, score, lettered & (score >= self.least)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket counts of each text, and of some words in its middle: short
    texts must be recognised as well as long ones."""
    for batch in text_batches(batches, BATCH):
        texts = Texts.of(batch.column("text"))
        parts = list(subwords(texts))
        at, buckets = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        order = np.argsort(at, kind="stable")
        at, buckets = at[order], buckets[order]
        middle = np.minimum(texts.first_word[:-1] + texts.n_words // 2, max(len(texts.word_starts) - 1, 0))
        rows: dict[str, list] = {"lang": [], "buckets": [], "counts": []}
        for i in np.flatnonzero(texts.n_words):
            first = texts.word_starts[middle[i]]
            last = texts.word_ends[min(middle[i] + 4, texts.first_word[i + 1] - 1)]
            for low, high in ((texts.bounds[i], texts.bounds[i + 1]), (first, last)):
                ids, counts = np.unique(buckets[np.searchsorted(at, low) : np.searchsorted(at, high)], return_counts=True)
                if len(ids):
                    rows["lang"].append(batch.column("lang")[int(i)].as_py())
                    rows["buckets"].append(ids.astype(np.int32))
                    rows["counts"].append(counts.astype(np.float32))
        yield pa.RecordBatch.from_arrays([pa.array(rows["lang"], pa.string()), pa.array(rows["buckets"], pa.list_(pa.int32())), pa.array(rows["counts"], pa.list_(pa.float32()))], list(rows))


def fit_languages(labelled: DataFrame, per_language: int = 1000, size: int = 16, steps: int = 1500, rate: float = 30.0, lost: float = 0.002, seed: int = 7) -> LanguageModel:
    """Train on about ``per_language`` texts of each value of ``lang``.

    ``labelled`` has ``text`` and ``lang``; rows with a null in either are left
    out, and copies of a text with the same label count once.  The texts are chosen
    by a hash of their content, so any order of rows gives the same model.  A fifth of the examples is kept apart: it sets the
    sharpness of the probabilities and the least probability that is accepted.
    Rejection may cost the share ``lost`` of the right predictions, however many
    labels are wrong.  The least probability is never below 1.5 times chance, so
    that a text in no learned language is rejected.
    Without labelled rows every text is ``und``.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    seen = {r.lang: r["count"] for r in rows.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    if not seen:
        return LanguageModel([UNKNOWN], np.zeros((1 << BITS, 1), np.float32), np.zeros(1), 1.0, 1.1)
    share = F.create_map(*(F.lit(x) for k, v in seen.items() for x in (k, min(1.0, per_language / v))))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).distinct().orderBy(F.xxhash64("text"), "lang")
    table = chosen.mapInArrow(_examples, "lang string, buckets array<int>, counts array<float>").toArrow()
    languages = sorted(seen)
    label = np.array([languages.index(x) for x in table.column("lang").to_pylist()])
    buckets, counts = table.column("buckets").combine_chunks(), table.column("counts").combine_chunks()
    rng = np.random.default_rng(seed)
    order = rng.permutation(np.lexsort((buckets.value_lengths().to_numpy(), label)))
    held, train = order[: len(order) // 5], order[len(order) // 5 :]

    def dense(which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The buckets that some examples use, and each example's shares."""
        ids, shares = ([column[int(i)].values.to_numpy() for i in which] for column in (buckets, counts))
        used, place = np.unique(np.concatenate(ids), return_inverse=True)
        x = np.zeros((len(which), len(used)), np.float32)
        x[np.repeat(np.arange(len(which)), [len(own) for own in ids]), place] = np.concatenate([own / own.sum() for own in shares])
        return used, x

    embedding = rng.normal(scale=0.1, size=(1 << BITS, size)).astype(np.float32)
    weights, bias = np.zeros((size, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    weights += rng.normal(scale=0.1, size=weights.shape)
    for turn in range(steps):
        which = rng.choice(train, 64)
        (used, x), step = dense(which), rate * (1 - turn / steps)
        hidden = x @ embedding[used]
        error = softmax(hidden @ weights + bias)
        error[np.arange(len(which)), label[which]] -= 1
        error /= len(which)
        embedding[used] -= step * (x.T @ (error @ weights.T))
        weights -= min(step, 1.0) * (hidden.T @ error)
        bias -= 0.1 * error.sum(axis=0)
    scores = embedding @ weights
    if not len(held):
        return LanguageModel(languages, scores, bias, 1.0, 0.0)
    parts = [dense(held[i : i + 256]) for i in range(0, len(held), 256)]
    raw = np.concatenate([x @ scores[used] for used, x in parts]) + bias
    truth = label[held]
    loss = {s: -np.log(softmax(raw * s)[np.arange(len(held)), truth] + 1e-12).mean() for s in 2.0 ** np.arange(-3, 6, 0.5)}
    sharpness = min(loss, key=loss.get)
    chance = softmax(raw * sharpness)
    top, right = chance.max(axis=1), chance.argmax(axis=1) == truth
    least = float(np.quantile(top[right], lost)) if right.any() else 0.0
    return LanguageModel(languages, scores, bias, float(sharpness), max(least, min(0.9, 1.5 / len(languages))))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred``, ``lang_score`` and
    ``lang_accepted`` added (columns of these names are replaced).

    A text that is null or has no letter is ``und`` with score 0 and is not
    accepted.  Only the whole text is an input of the prediction.
    """
    kept = docs.drop("lang_pred", "lang_score", "lang_accepted")
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType()), T.StructField("lang_accepted", T.BooleanType())]
    schema = T.StructType([*kept.schema.fields, *added])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, BATCH):
            names, score, accepted = model.predict(batch.column("text"))
            found = [pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=schema.names)

    return kept.mapInArrow(predict, schema)
