"""Resampling, manifest and licence queries, compared with plain loops over small
made-up tables."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from txvigil.llm import queries
from txvigil.llm.licenses import evaluate, read_expression, scan_licenses
from txvigil.llm.manifest import fold, leaf_digest, manifest
from txvigil.llm.order import with_place
from txvigil.llm.resampling import bucket_gains, crc32_spans, draw_by_weight, importance_weights

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def words_of(text):
    return WORD.findall((text or "").translate(SMALL))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents; one source has most of them, one a single one."""
    r = random.Random(5)
    words = ["".join(r.choice("abcdefgé") for _ in range(r.randint(1, 9))) for _ in range(300)] + ["x" * 40, "MIT", "License", "Apache", "CC", "BY", "GNU General Public License"]
    out = [
        (0, None, None, None, None), (1, "", "en", "", 0), (2, " \n", "", "s2", 2), (3, "y" * 90_000, "en", "s1", 90_000),
        (4, "the MIT", "en", "s1", 7), (5, "License, MIT-license", "en", "s1", 20), (6, "again " * 30_000, "en", "s1", 7), (7, "GNU général", None, "é", 3),
    ]
    for doc_id in range(10, 330):
        text = "".join(r.choice(words) + r.choice([" ", " ", " ", ", ", "\n", "-"]) for _ in range(r.choice([3, 19, 20, 21, 60, 200])))
        out.append((doc_id * 7, text, r.choice(["en", "de", None]), r.choice(["s1"] * 9 + ["s10", "S2", None]), len(text)))
    return out


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCUMENTS).repartition(5).write.parquet(f"{root}/documents.parquet")
    target = [(k, text) for k, (_, text, *_) in enumerate(rows[20:60])] + [(99, None)]
    spark.createDataFrame(target, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def plain_draw(rows, target):
    def buckets(text):
        words = words_of(text)
        return [zlib.crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:], strict=False))]]

    own = {doc_id: buckets(text) for doc_id, text, *_ in rows}
    corpus = Counter(b for found in own.values() for b in found)
    wanted = Counter(b for text in target for b in buckets(text))
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in range(10_000)]
    out = {}
    for doc_id, found in own.items():
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        out[doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long = [doc_id for doc_id, text, *_ in rows if len(words_of(text)) >= 20]
    for rank, doc_id in enumerate(sorted(long, key=lambda d: (-out[d][2], d))[: 25 * len(long) // 100]):
        out[doc_id][3] = rank + 1
    return {d: tuple(x) for d, x in out.items()}


def plain_manifest(rows):
    def leaf(row, text):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], text)))

    def grow(nodes):
        """The last node, and for each node its runs with its place in them."""
        paths, at = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            runs = [nodes[k : k + 16] for k in range(0, len(nodes), 16)]
            for k, place in enumerate(at):
                paths[k].append((runs[place // 16], place % 16))
                at[k] = place // 16
            nodes = [sha(*run) for run in runs]
        return nodes[0], paths

    parts = {}
    for row in sorted(rows):
        parts.setdefault(row[3], []).append(row)
    names = sorted(parts, key=lambda s: (s is not None, (s or "").encode()))
    grown = {s: grow([leaf(r, r[1]) for r in parts[s]]) for s in names}
    root, last = grow([grown[s][0] for s in names])
    out = {}
    for s, own in zip(names, last, strict=True):
        for row, path in zip(parts[s], grown[s][1], strict=True):
            steps = path + own
            proof = sha(*(d for run, k in steps for d in run[:k] + run[k + 1 :]))
            changed = zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[1] is not None
            folded = leaf(row, row[1].translate(SMALL) if changed else row[1])
            for run, k in steps:
                folded = sha(*run[:k], folded, *run[k + 1 :])
            out[row[0]] = (leaf(row, row[1]), grown[s][0], root, proof, folded, folded == root)
    return out


def plain_notices(rows):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    out = {}
    for doc_id, text, *_ in rows:
        words = words_of(text)
        found = sorted((k, label) for phrase, label in phrases.items() for k in range(len(words)) if words[k : k + phrase.count(" ") + 1] == phrase.split())
        out[doc_id] = (len(words), len(found), found[0][0] if found else None, found[-1][0] if found else None, ",".join(sorted({n for _, n in found})))
    return out


def test_draw_matches_plain_loop(spark, rows, folder):
    found = queries.resampling_job(spark, folder).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found} == plain_draw(rows, [text for _, text, *_ in rows[20:60]])
    assert len(found) == len(rows)


def test_manifest_matches_plain_loop(spark, rows, folder):
    found = queries.manifest_job(spark, folder).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root, r.verified) for r in found} == plain_manifest(rows)
    assert len(found) == len(rows)
    assert 0 < sum(not r.verified for r in found) < len(rows) / 4


def test_notices_match_plain_loop(spark, rows, folder):
    found = queries.licenses_job(spark, folder).collect()
    want = plain_notices(rows)
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found} == want
    assert sum(n for _, n, *_ in want.values()) > 20
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in found)


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    jobs = [job for name, job in vars(queries).items() if name.endswith("_job")]
    assert len(jobs) == 12
    for job in jobs:
        assert job(spark, str(tmp_path)).collect() == [], job.__name__


def test_crc32_of_spans():
    data = np.frombuffer(b"one two " + b"z" * 100 + b" three", np.uint8)
    starts, ends = np.array([0, 4, 8, 109, 3]), np.array([3, 7, 108, 114, 3])
    first = crc32_spans(data, starts, ends)
    spans = [data[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
    assert first.tolist() == [zlib.crc32(s) for s in spans]
    assert crc32_spans(data, starts, ends, first).tolist() == [zlib.crc32(s + s) for s in spans]


def test_draw_bears_odd_rows(spark):
    """Repeated rows, a null key and columns with the names of the results."""
    text = "one two three " * 10
    docs = spark.createDataFrame([(1, text, 5), (1, text, 5), (None, text, 6), (2, None, 7)], "doc_id long, text string, weight long")
    weighed = importance_weights(docs, docs)
    assert weighed.columns == ["doc_id", "n_words", "n_features", "weight"]
    drawn = draw_by_weight(weighed, "doc_id", percent=100).collect()
    assert sorted(r["rank"] for r in drawn if r["rank"]) == [1, 2, 3]
    assert bucket_gains(np.zeros(4, int), np.zeros(4, int)).tolist() == [0] * 4


def test_places_are_gapless_with_ties(spark):
    rows = spark.range(5000).select((F.col("id") % 3).alias("a"), F.col("id").alias("b"))
    placed = with_place(rows, [F.desc("a"), F.col("b")], "place").collect()
    assert [r.place for r in sorted(placed, key=lambda r: (-r.a, r.b))] == list(range(5000))


def test_manifest_bears_repeated_rows_and_clashing_names(spark):
    rows = spark.createDataFrame([(1, "p", "old")] * 3 + [(None, None, "x")], "id long, part string, root string")
    found = manifest(rows.withColumn("leaf", leaf_digest([F.col("id"), F.col("part")])), "part", ["id"], "leaf", fanout=2)
    assert found.columns == ["id", "part", "leaf", "subroot", "root", "path"]
    checked = found.withColumn("folded", fold(F.col("leaf"), F.col("path"))).collect()
    assert len(checked) == 4 and len({r.root for r in checked}) == 1
    assert all(r.folded == r.root for r in checked)


@pytest.mark.parametrize("text, names, openness", [
    (b" MIT", {"mit"}, 1.0),
    (b" Apache-2.0 OR GPL-2.0-only", {"apache", "gpl"}, 1.0),
    (b" MIT AND GPL-3.0+ and more words", {"mit", "gpl"}, 0.4),
    (b" MIT OR GPL-2.0-only AND CC-BY-NC-4.0", {"mit", "gpl", "cc-by-nc"}, 1.0),
    (b" (MIT OR GPL-2.0-only) AND CC-BY-NC-4.0)", {"mit", "gpl", "cc-by-nc"}, 0.2),
    (b" GPL-2.0-only WITH Classpath-exception-2.0 -->", {"gpl"}, 0.7),
    (b" (BSD-3-Clause OR", {"bsd"}, 1.0),
    (b" OR", set(), 0.5),
    (b"\nMIT", set(), 0.5),
])
def test_license_expressions(text, names, openness):
    assert evaluate(read_expression(text)) == (names, openness)


def test_tags_and_further_notices(spark):
    rows = [
        (1, "# SPDX-License-Identifier: MIT OR GPL-2.0-only\nprint()"), (2, "SPDX-License-Identifier without a colon"),
        (3, "Licensed under CC BY-NC 4.0."), (4, "All rights reserved. Released under the MIT License."), (5, None),
    ]
    found = {r.doc_id: (r.licenses, r.openness) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (["gpl", "mit"], 1.0), 2: ([], 0.5), 3: (["cc-by", "cc-by-nc"], 0.2), 4: (["all-rights-reserved", "mit"], 0.0), 5: ([], 0.5)}
