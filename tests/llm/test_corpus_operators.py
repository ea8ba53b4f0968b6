"""Operators on documents, compared with plain versions on small made-up rows."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

import corpus_pipeline
from txvigil.llm import queries
from txvigil.llm.bpe import encode_decode
from txvigil.llm.fingerprints import fingerprint
from txvigil.llm.language import fit_languages, identify_languages
from txvigil.llm.lines import near, remove_repeated_lines
from txvigil.llm.near_duplicates import MOST, POINT, Tree, across, block_pairs, count_points, keep_one_of_each, near_duplicate_groups, shingle_sets, split_cells, stacked
from txvigil.llm.packing import best_fit, pack_documents, pack_pieces
from txvigil.llm.quality_rules import judge_quality
from txvigil.llm.repeats import remove_repeats
from txvigil.llm.sharding import balanced_shards
from txvigil.llm.store import HashFilter
from txvigil.llm.text import Texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string"
# Rows that every operator must bear: nulls, no words, ties, repeated rows and a
# very long text.
ODD = [(None, None), (None, "a lonely text"), (1, None), (2, ""), (3, " \n\t"), (4, "一 二"), (5, "same"), (5, "same"), (5, "other"), (6, "word " * 40_000), (7, "x" * 100_000)]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    """Made-up documents built from shared passages with small changes."""
    r = random.Random(3)
    words = ["".join(r.choice("abcdefghij") for _ in range(4)) for _ in range(2000)]
    bases = [[r.choice(words) for _ in range(r.choice([3, 8, 12, 30, 51, 60, 100, 300]))] for _ in range(30)]
    rows = []
    for doc_id in range(250):
        parts = []
        for _ in range(r.choice([1, 1, 2, 3])):
            own = list(r.choice(bases))
            for _ in range(r.choice([0, 0, 1, 2, 5])):
                own[r.randrange(len(own))] = r.choice(words)
            parts.append(" ".join(own))
        if r.random() < 0.2:
            parts.append(" ".join(["again"] * r.randint(1, 90)))
        rows.append((doc_id, "\n".join(parts)))
    return rows


@pytest.mark.parametrize("most", [MOST, 8])
def test_near_duplicates_match_all_pairs(spark, texts, most):
    rows = [*texts, (900, None), (901, ""), (902, "One two"), (903, "one TWO")]
    sets, group = {}, {}
    for doc_id, text in rows:
        words = WORD.findall((text or "").lower())
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        group[doc_id] = {doc_id}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] is not group[b]:
                group[a] |= group[b]
                for c in group[b]:
                    group[c] = group[a]
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(3), most).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {d: (len(s), min(group[d])) for d, s in sets.items()}


def test_few_hashes_are_little_to_fetch(spark, monkeypatch):
    hashes = spark.range(5000).select(F.xxhash64("id").alias("hash"))
    kind, fetched = type(hashes), []
    rows = kind.toLocalIterator
    monkeypatch.setattr(kind, "toLocalIterator", lambda df: (fetched.append(r) or r for r in rows(df)))
    put_in = HashFilter(hashes, "hash")
    assert 0 < len(fetched) <= 64
    assert put_in(hashes.toPandas()["hash"].to_numpy().view(np.uint64)).all()
    assert put_in(np.random.default_rng(1).integers(0, 2**64, 10_000, np.uint64)).mean() < 0.02


def test_long_texts_of_one_template_are_told_apart():
    """Made-up texts that share 60 % of their words, and two near copies."""
    r = random.Random(9)
    shared = [str(r.random()) for _ in range(6000)]
    texts = [" ".join(shared + [str(r.random()) for _ in range(4000)]) for _ in range(30)]
    texts += [texts[0] + " more words", " ".join(texts[0].split()[:9000])]
    shingles, bounds = shingle_sets(Texts.of(pa.array(texts)))
    tree = Tree(stacked(count_points(shingles, bounds)), np.diff(bounds))
    assert across(tree, np.arange(len(texts))) == [(30, 0), (31, 0), (31, 30)]


def test_no_search_holds_a_large_cell(spark):
    """One cell of 1,000 members in two groups, one of which has three members."""
    members = spark.range(1000).select(F.lit(7).cast("long").alias("cell"), F.col("id").alias("key"))
    large = members.groupBy("cell").agg(F.count(F.lit(1)).alias("n"))
    parts = [r["count"] for r in split_cells(members, large, 100).groupBy("cell").count().collect()]
    assert sum(parts) == 1000 and max(parts) <= 100
    point = F.lit(np.ones(POINT, "<u2").tobytes())
    grouped = members.withColumns({"component": F.when(F.col("key") < 3, 0).otherwise(3).cast("long"), "size": F.lit(POINT).cast("long"), "point": point})
    met = block_pairs(grouped, 100).groupBy("cell").agg(F.collect_set("key").alias("keys")).collect()
    assert max(len(r["keys"]) for r in met) <= 100
    assert all(any({a, b} <= set(r["keys"]) for r in met) for a in range(3) for b in range(3, 1000))
    assert len(met) <= 2 * 1000 / 50


def test_passages_match_every_window(spark, texts):
    first = {}
    for doc_id, text in texts:
        words = WORD.findall(text)
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k : k + 50]), doc_id)
    want = {}
    for doc_id, text in texts:
        words = WORD.findall(text)
        gone = {k + j for k in range(len(words) - 49) if first[tuple(words[k : k + 50])] < doc_id for j in range(50)}
        want[doc_id] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert any(x[1] for x in want.values())
    found = remove_repeats(spark.createDataFrame(texts, SCHEMA).repartition(3)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == want


def near_lines(a, b):
    """Whether two lines, given as words, differ by one edit that counts."""
    if min(len(a), len(b)) >= 10:
        return near(a, b)
    a_text, b_text = " ".join(a), " ".join(b)
    return max(len(a), len(b)) < 10 and min(len(a_text), len(b_text)) >= 10 and near(a_text, b_text)


@pytest.fixture(scope="module")
def short_lines():
    """Made-up documents of short lines, many with one character changed."""
    r = random.Random(4)
    bases = [" ".join("".join(r.choice("abcé中") for _ in range(r.choice([1, 3, 5, 12]))) for _ in range(r.randint(1, 11))) for _ in range(60)]
    rows = []
    for doc_id in range(150):
        lines = []
        for _ in range(4):
            line, at = r.choice(bases), r.randrange(20)
            lines.append(r.choice([line, line[:at] + r.choice(["", "x", " ", "\t "]) + line[at + r.choice([0, 1]) :]]))
        rows.append((doc_id, "\n".join(lines)))
    return rows


@pytest.mark.parametrize("short", [False, True])
def test_lines_match_all_pairs(spark, texts, short_lines, short):
    texts = short_lines if short else texts
    first = {}
    places = [(d, k, tuple(WORD.findall(line)), line) for d, text in texts for k, line in enumerate(text.split("\n"))]
    for d, k, words, _ in places:
        if words:
            first.setdefault(words, (d, k))
    late = {w for w in first if any(first[v] < first[w] and near_lines(v, w) for v in first)}
    want = collections.defaultdict(list)
    for d, k, words, line in places:
        want[d] += [line] if not words or (first[words] == (d, k) and words not in late) else []
    assert late
    found = remove_repeated_lines(spark.createDataFrame(texts, SCHEMA).repartition(3)).collect()
    assert {r.doc_id: r.kept_text for r in found} == {d: "\n".join(want[d]) for d, _ in texts}
    assert any(len(w) < 10 for w in late) == short


@pytest.mark.parametrize(("a", "b", "same"), [("a b c", "a b c", True), ("a b c", "a c", True), ("a c", "a b c", True), ("a b c", "a x c", True), ("a b c", "b a c", False), ("a", "a b c", False)])
def test_near_lines(a, b, same):
    assert near(a.split(), b.split()) is same


def test_encoding_matches_the_library(spark):
    r = random.Random(5)
    pieces = [*"abcdefgh''!!.12 éǗ̈中😀\n\t ΣİK", "<|endoftext|>", "'re", "the", "tion"]
    rows = [(k, "".join(r.choice(pieces if k % 3 else "abcdeinorst'") for _ in range(r.choice([1, 5, 60, 500])))) for k in range(300)] + ODD
    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    outputs = {"ids": (T.BinaryType(), lambda ids, text: ids), "text": (T.StringType(), lambda ids, text: text)}
    found = encode_decode(spark.createDataFrame(rows, SCHEMA).coalesce(1), tokenizer("word_bpe_49k.json"), outputs).collect()
    for (_, text), row in zip(rows, found, strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.text == plain.decode(ids, skip_special_tokens=False)


def test_packing_places_all_tokens_once(spark):
    rows = [(1000 + k, "some words to pack " * (k % 700)) for k in range(300)] + ODD + [(8, " " * 300_000)]
    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    found = pack_documents(spark.createDataFrame(rows, SCHEMA), tokenizer("byte_bpe_50k.json"), with_ids=True).collect()
    own, bins = collections.defaultdict(list), collections.defaultdict(list)
    for r in found:
        assert r.ids_crc32 == zlib.crc32(r.ids)
        assert len(r.ids) == 4 * r.length <= 4 * 2048
        own[r.doc_id].append(r)
        bins[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in rows[:300]:
        ids = b"".join(bytes(r.ids) for r in sorted(own[doc_id], key=lambda r: r.piece))
        assert np.frombuffer(ids, "<u4").tolist() == [*plain.encode(text, add_special_tokens=False).ids, 0]
    for places in bins.values():
        places.sort()
        assert [p[0] for p in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
    assert len(bins) <= 1.05 * sum(r.length for r in found) / 2048 + 1


def test_packing_keeps_every_capacity():
    counts = {100: 50, 60: 70, 5: 400}
    places = best_fit(counts, 128, 6, 128.0**2 * 0.7)
    length = np.repeat(list(counts), list(counts.values()))
    where, _ = places.find(length, np.concatenate([np.arange(n) for n in counts.values()]))
    assert np.bincount(where, length).max() <= 128
    assert np.bincount(where).max() <= 6
    assert np.bincount(where, length**2).max() <= 128.0**2 * 0.7


def test_empty_texts_fill_a_sequence(spark):
    pieces = spark.range(4096).select("id", F.lit(1).cast("long").alias("length"))
    assert pack_pieces(pieces, ("id",)).select("sequence_id").distinct().count() == 2


def test_shards_are_even_and_keep_links(spark):
    rows = [(k, k % 40 if k < 400 else 1000 if k < 900 else None) for k in range(1501)]
    found = balanced_shards(spark.createDataFrame(rows, "doc_id long, link long"), "link", ["doc_id", "link"], shards=10).collect()
    slots, links = collections.defaultdict(list), collections.defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        links[r.link].add(r.shard)
    assert sorted(map(len, slots.values())) == [150] * 9 + [151]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(links[k]) > 1 for k in range(40)) <= 2
    assert len(links[1000]) == 4


def test_groups_that_fit_a_shard_stay_whole(spark):
    """Ten groups of 70 to 97 rows and one of 330, for shards of 150 rows."""
    rows = [(1000 * g + k, g) for g in range(10) for k in range(70 + 3 * g)] + [(20_000 + k, 99) for k in range(330)]
    rows += [(30_000 + k, None) for k in range(1500 - len(rows))]
    found = balanced_shards(spark.createDataFrame(rows, "doc_id long, link long"), "link", ["doc_id", "link"], shards=10).collect()
    shards = collections.defaultdict(set)
    for r in found:
        shards[r.link].add(r.shard)
    assert len(found) == 1500
    assert set(collections.Counter(r.shard for r in found).values()) == {150}
    assert len(shards[99]) == 3
    assert sum(len(shards[g]) for g in range(10)) <= 13


def test_fingerprints_follow_edits():
    r = random.Random(1)
    text = "".join(r.choice("abcdefgh ") for _ in range(3000))
    same = lambda a, b: np.mean([a[k : k + 4] == b[k : k + 4] for k in range(0, len(a), 4)])
    own = fingerprint(text)
    small, large = fingerprint(text[:1500] + "x" + text[1500:]), fingerprint(text[:1500] + "".join(r.choice("abcdefgh ") for _ in range(1500)))
    assert own == fingerprint(text)
    assert same(own, small) > 0.8 > same(own, large) > 0 == same(own, fingerprint(text[::-1]))
    assert len({len(fingerprint(t)) for t in ("", "a", "ab" * 50_000)}) == 1


def test_fingerprints_use_all_of_a_repetitive_text():
    """Made-up texts that repeat a passage; a third of the passage is replaced."""
    r, found = random.Random(2), []
    passage = lambda n: "".join(r.choice("abcdefgh ") for _ in range(n))
    for _ in range(30):
        kept, old, new = passage(400), passage(200), passage(200)
        a, b = fingerprint((kept + old) * 80), fingerprint((kept + new) * 80)
        found.append(np.mean([a[k : k + 4] == b[k : k + 4] for k in range(0, len(a), 4)]))
    assert 0.1 < np.mean(found) < 0.4
    assert np.std(found) < 0.1


def test_language_on_texts_kept_apart(spark, small):
    found = queries.language_job(spark, small)
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.9


def test_language_rejects_texts_without_letters(spark):
    rows = [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("text", None)] * 20
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"), steps=50)
    found = identify_languages(spark.createDataFrame([(1, None), (2, "12 + 3"), (3, "the dog")], SCHEMA), model).collect()
    assert [(r.lang_pred, r.lang_accepted) for r in found[:2]] == [("und", False)] * 2
    assert found[2].lang_pred == "en"


def test_copies_of_a_text_do_not_change_the_languages(spark):
    """Made-up sentences, one of which has 500 copies."""
    rows = [(f"the cat and dog number {'abcdefghij'[k % 10] * (k // 10 + 1)}", "en") for k in range(60)] + [(f"der Hund und Katze {'klmnopqrst'[k % 10] * (k // 10 + 1)}", "de") for k in range(60)]
    one, many = (fit_languages(spark.createDataFrame(own, "text string, lang string"), steps=50) for own in (rows, rows + rows[:1] * 500))
    assert np.array_equal(one.scores, many.scores)


def test_quality_follows_labels(spark, data_root):
    small = os.path.join(data_root, "sf0.01")  # a few hundred labels
    labels = spark.read.parquet(f"{small}/labels.parquet").select("doc_id", "quality")
    scored = queries.quality_score_job(spark, small).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.9
    kept = queries.quality_rules_job(spark, small).where("not base_failed").join(labels, "doc_id").collect()
    assert np.mean([r.kept == bool(r.quality) for r in kept]) > 0.9


def test_counts_match_plain_python(spark, texts):
    rows = [*texts[:40], (800, "a # b\na # b\n\n a b"), (801, None), (802, "é ü é ü é ü é ü")]
    for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect():
        text = dict(rows)[r.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        grams = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        seen = collections.Counter(grams)
        again = {k + j for k, g in enumerate(grams) if seen[g] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


@pytest.mark.parametrize("rows", [ODD, []])
def test_stages_bear_odd_rows(spark, rows):
    """Every stage takes nulls, repeated rows, very long texts and no rows."""
    full = [(d, t, "en", "web", len(t or "")) for d, t in rows]
    docs = spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, "")
        assert out.count() <= max(len(rows), 1) * 150, name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert out.columns == docs.columns
    assert keep_one_of_each(docs).where("doc_id = 5 and text = 'same'").count() == min(len(rows), 1)


def test_removed_digest_matches_text(spark, texts):
    row = remove_repeats(spark.createDataFrame(texts[:5], SCHEMA)).first()
    assert row.kept_sha256 == hashlib.sha256(row.kept_text.encode()).hexdigest()


def test_wrong_labels_do_not_cost_documents_of_known_languages(spark):
    """Made-up sentences; one label in ten names the other language."""
    from txvigil.llm.language import fit_languages, identify_languages

    words = {"en": "the house with this thing where they think", "de": "das haus mit einer sache und nicht auch schon"}
    rows = []
    for n in range(400):
        lang, other = ("en", "de") if n % 2 else ("de", "en")
        own = words[lang].split()
        text = " ".join(own[(n * k + k * k) % len(own)] for k in range(1, 30))
        rows.append((text + f" {n}", other if n % 20 < 2 else lang, lang))
    docs = spark.createDataFrame(rows, "text string, lang string, truth string")
    found = identify_languages(docs, fit_languages(docs, steps=300)).toPandas()
    assert found["lang_accepted"].mean() >= 0.98
    assert (found["lang_pred"] == found["truth"]).mean() >= 0.98
