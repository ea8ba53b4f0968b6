"""Quality filtering by rules whose accuracies are estimated, not assumed.

Each rule looks at one ratio of a document's counts and votes good (1), bad
(-1) or abstains (0).  Expectation-maximisation finds how often each rule votes
each way on good and on bad documents, without labels, from the number of
documents with each combination of votes.  The posterior probability that a
document is good then decides, so one doubtful ratio does not remove a document
that all accurate rules approve.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txvigil.llm.statistics import with_statistics
from txvigil.llm.store import stored


@dataclass(frozen=True)
class Rule:
    """Votes good within ``good``, bad outside ``fair`` and abstains between."""

    name: str
    part: str
    whole: str
    good: tuple[float, float]
    fair: tuple[float, float]

    def vote(self) -> Column:
        ratio = F.col(self.part) / F.greatest(F.col(self.whole), F.lit(1))
        return F.when(ratio.between(*self.good), 1).when(ratio.between(*self.fair), 0).otherwise(-1)


RULES = (
    Rule("symbols", "n_symbols", "n_words", (0, 0.02), (0, 0.1)),
    Rule("repeated lines", "n_dup_lines", "n_lines", (0, 0.1), (0, 0.3)),
    Rule("repeated phrases", "n_repeat_words", "n_words", (0, 0.2), (0, 0.4)),
    Rule("word length", "word_chars", "n_words", (3, 9), (2, 12)),
    Rule("capitals", "n_capitals", "n_letters", (0, 0.15), (0, 0.35)),
    Rule("marks", "n_marks", "n_words", (0, 0.4), (0, 0.9)),
    Rule("digits", "n_digits", "word_chars", (0, 0.1), (0, 0.3)),
)


def estimate_posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of a good document for each row of ``votes`` (-1, 0, 1),
    seen ``counts`` times.

    Junk comes in kinds, and each kind offends few rules, so the start doubts a
    document with one bad vote and more so one with two.  From there on the
    votes of all documents decide how much each rule says."""
    kinds = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    good = np.array([0.95, 0.4, 0.05])[np.minimum((votes < 0).sum(axis=1), 2)]
    for _ in range(rounds):
        logs = []
        for share in (good, 1 - good):
            weight = share * counts
            seen = np.einsum("p,prv->rv", weight, kinds) + 1
            logs.append(np.log((weight.sum() + 1) / (counts.sum() + 2)) + np.einsum("prv,rv->p", kinds, np.log(seen / seen.sum(axis=1, keepdims=True))))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return good


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, least: float = 0.5, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Each document's counts, ``votes``, ``p_good`` and ``good`` (``p_good``
    of at least ``least``).

    ``docs`` needs ``text`` and the ``keep`` columns; other columns are left
    out.  A null or empty text has zero counts and is judged by the same votes.
    Repeated rows stay, and an empty table gives an empty result.  The driver
    sees one row for each combination of votes: at most 3 ** len(rules).
    """
    counted = stored(with_statistics(docs, *keep), "document-counts")  # read twice
    voted = counted.withColumn("votes", F.array(*(r.vote().cast("int") for r in rules)))
    seen = voted.groupBy("votes").count().collect()
    schema = "votes array<int>, p_good double"
    posterior = estimate_posteriors(np.array([r.votes for r in seen]), np.array([r["count"] for r in seen], float)) if seen else []
    table = docs.sparkSession.createDataFrame([(r.votes, float(p)) for r, p in zip(seen, posterior, strict=True)], schema)
    return voted.join(F.broadcast(table), "votes").withColumn("good", F.col("p_good") >= least)
