"""The text preparation operators against plain Python, on small rows with odd ones among them:
nulls, empty texts, repeated rows and ids, a long text, and columns with names used inside."""

from __future__ import annotations

import hashlib
import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyspark.llm import benchmarks, blocks, languages, licences, mixing, personal_data, quality, similarity_join, suffix_dedup, toxicity, window_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, block int, place string"


def _rows() -> list[tuple]:
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdeé", k=pick.randint(1, 6))) for _ in range(400)]
    texts = [" ".join(pick.choices(vocabulary, k=pick.randint(5, 120))) for _ in range(60)]
    shared = " ".join(pick.choices(vocabulary, k=20))
    texts += [f"{t}\n{shared} {t[:40]}" for t in texts[:10]]  # a passage in common
    texts += [t.replace(" a", " b", 1) for t in texts[10:25]]  # near copies
    texts += texts[25:30] + ["", "   \n", "one", "One", "one two three", " ".join(pick.choices(vocabulary, k=6000))]
    rows = [(i * 3, t, "en" if i % 2 else "de", f"s{i % 3}", 1, "x") for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[0], (6, texts[40], None, None, None, None), (999, None, None, "s1", None, None)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _covered(rows, pieces, size):
    """For each row its pieces and which of them an earlier document's windows cover."""
    first: dict = {}
    cut = [(i, pieces(t or "")) for i, t, *_ in rows]
    for i, p in cut:
        for a in range(len(p) - size + 1):
            key = tuple(p[a : a + size])
            first[key] = min(first.get(key, i), i)
    for i, p in cut:
        gone = {b for a in range(len(p) - size + 1) if first[tuple(p[a : a + size])] < i for b in range(a, a + size)}
        yield i, p, gone


#: Blocks of all sizes must find the same: a few that ask one another at once, and many that
#: merge what they ask in several steps.
LAYOUTS = pytest.mark.parametrize("layout", [{"block_bytes": 4000}, {"block_bytes": 1500, "fan_bits": 1}], ids=["few", "many"])


@LAYOUTS
def test_repeated_windows(docs, rows, empty, layout):
    expected = Counter((i, " ".join(w for k, w in enumerate(p) if k not in gone), len(p), len(gone)) for i, p, gone in _covered(rows, WORD.findall, 13))
    kept = window_dedup.remove_repeated_windows(docs, **layout)
    assert Counter(map(tuple, kept.collect())) == expected
    assert sum(x[3] for x in expected) > 0
    assert window_dedup.remove_repeated_windows(empty).count() == 0


@LAYOUTS
def test_repeated_strings(docs, rows, empty, layout):
    expected = Counter(
        (i, bytes(b for k, b in enumerate(p) if k not in gone), len(p), len(gone), sum(k - 1 not in gone for k in gone)) for i, p, gone in _covered(rows, str.encode, 50)
    )
    kept = suffix_dedup.remove_repeated_strings(docs, **layout).collect()
    assert Counter((r.doc_id, bytes(r.text), r.n_bytes, r.n_removed, r.n_spans) for r in kept) == expected
    assert suffix_dedup.remove_repeated_strings(empty).count() == 0


def _linked_sets(rows):
    """Each row's id, its number of shingles and the least id that it is linked with."""

    def shingles(text):
        words = WORD.findall((text or "").lower())
        n = min(5, len(words))
        return frozenset(tuple(words[a : a + n]) for a in range(len(words) - n + 1)) if n else frozenset()

    sets = [(i, shingles(t)) for i, t, *_ in rows]
    label = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and 100 * len(x & y) >= 80 * len(x | y):
                old, new = label[a], label[b]
                label = [new if v == old else v for v in label]
    least = {v: min(i for (i, _), w in zip(sets, label) if w == v) for v in label}
    return Counter((i, len(s), least[v]) for (i, s), v in zip(sets, label))


@LAYOUTS
def test_similar_documents(docs, rows, empty, layout):
    assert Counter(map(tuple, similarity_join.link_similar(docs, **layout).collect())) == _linked_sets(rows)
    assert similarity_join.link_similar(empty).count() == 0


def test_similar_documents_made_of_shared_passages(spark):
    pick = random.Random(3)
    pool = [" ".join(pick.choices("abcdefghijklmnop", k=pick.randint(3, 30))) for _ in range(16)]
    texts = [" ".join(p for p in pool if p in some) for some in (pick.sample(pool, 12) for _ in range(90))] + [" ".join(pick.sample(pool, 5)) for _ in range(60)]
    rows = list(enumerate(texts))
    expected = _linked_sets(rows)
    assert 20 < sum(i != least for i, _, least in expected) < 120
    linked = similarity_join.link_similar(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, linked.collect())) == expected


def test_blocks_hold_neighbouring_ids_and_send_no_more_rows_in_a_larger_table(spark):
    for n in (200, 1600):
        docs = spark.range(n).select((F.col("id") * 7).alias("doc_id"), F.lit("x" * 50).alias("text"))
        dealt = blocks.in_blocks(docs, block_bytes=500, fan_bits=2)
        limits = dealt.rows.groupBy("block").agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).orderBy("block").collect()
        assert dealt.slice_bits == 2  # rows for each block: four
        assert n / 10 * 0.9 <= len(limits) <= dealt.count and max(x[3] for x in limits) <= 20
        assert all(a[2] < b[1] for a, b in zip(limits, limits[1:]))


def test_benchmark_text(spark, docs, rows, empty):
    texts = [rows[3][1].upper() + "!", " ".join(rows[20][1].split()[5:25]), "one two", "", None, rows[3][1]]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id int, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    phrases: dict = {}
    for i, t in enumerate(texts):
        w = word.findall((t or "").translate(fold))
        for a in range(max(0, len(w) - min(10, len(w)) + 1) if w else 0):
            phrases.setdefault(tuple(w[a : a + min(10, len(w))]), set()).add(str(i))
    expected = Counter()
    for i, t, *_ in rows:
        w = word.findall((t or "").translate(fold))
        found = [(a, a + len(p), p) for p in phrases for a in range(len(w) - len(p) + 1) if tuple(w[a : a + len(p)]) == p]
        expected[i, len(w), len({k for a, b, _ in found for k in range(a, b)}), tuple(sorted({x for *_, p in found for x in phrases[p]}))] += 1
    got = benchmarks.find_benchmark_text(docs, items).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == expected
    assert benchmarks.find_benchmark_text(empty, items).count() == 0
    assert benchmarks.find_benchmark_text(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert benchmarks.near_matches(docs, items, within=12).count() > 0


def test_quality_keeps_ordinary_documents(spark, empty):
    pick = random.Random(1)
    plain = [" ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 8))) for _ in range(200)) for _ in range(60)]
    junk = [" ".join(f"{w}***" for w in plain[0].split()), "again and again " * 60, "short", "", None]
    docs = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(plain + junk)], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in quality.judge_quality(docs).collect()}
    assert {i for i, k in kept.items() if k} == set(range(60))
    assert quality.judge_quality(empty).count() == 0


def test_quality_rejects_much_junk_and_junk_of_small_sources(spark):
    pick = random.Random(4)

    def text(mark=""):  # junk is made up for the test: symbols behind every word
        return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 8))) + mark for _ in range(pick.randint(100, 300)))

    rows = [(i, text(), "en", "large") for i in range(120)] + [(1000 + i, text("#*"), "en", "large") for i in range(60)]
    rows += [(200, text(), "en", "small"), (1200, text("#*"), "en", "tiny")]
    judged = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in judged if r.kept} == {i for i, *_ in rows if i < 1000}


def test_languages(spark, docs, empty):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 5)]
    model = languages.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, "the dogs"), (2, "Hunde und Katzen"), (3, "123 !"), (4, None), (5, "")]
    got = languages.identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}
    assert all(0 <= r.score <= 1 for r in got)
    unlearnt = languages.learn(empty)
    assert languages.identify_languages(docs, unlearnt).where("lang_pred = 'und'").count() == docs.count()


def test_rare_languages_are_learnt(spark):
    rows = [(i, "the cat and the dog", "en") for i in range(2000)] + [(-1, "der Hund und die Katze", "de")]
    model = languages.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample=20)
    assert model.languages == ["de", "en"]


def test_unclear_languages_are_dropped(spark):
    pick = random.Random(3)
    # Made-up languages: words of different syllables, and letters at random.
    syllables = {"a": ["ba", "lo", "mi", "ne"], "b": ["sch", "urk", "ont", "eff"], "c": ["yx", "wq", "jî", "vaz"]}

    def text(lang, n):
        return " ".join("".join(pick.choices(syllables[lang], k=pick.randint(1, 4))) for _ in range(n))

    model = languages.learn(spark.createDataFrame([(i, text(lang, 80), lang) for i in range(40) for lang in "ab"], "doc_id long, text string, lang string"))
    clear = [text("a", 5), text("b", 12), text("a", 900)]
    unclear = [text("a", 300) + " " + text("b", 300), text("c", 300), " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(300))]
    docs = spark.createDataFrame(list(enumerate(clear + unclear)), "doc_id long, text string")
    assert {r.doc_id for r in languages.keep_identified(docs, model).collect()} == {0, 1, 2}


def test_toxicity_of_unseen_misspellings(spark, empty):
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(300)]
    # "zorkwig" is made up for the test and stands for an insult.
    rows = [(i, " ".join(pick.choices(words, k=40) + ["zorkwig", "zorkwigs"] * (i % 2)), i % 2) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(docs.drop("toxic"), docs.drop("text"))
    asked = [(1, " ".join(words[:30]) + " zorkwigg zorkwigz"), (2, " ".join(words[30:60])), (3, None), (4, "")]
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert got[1] > 0.5 > max(got[2], got[3], got[4])
    assert toxicity.score_toxicity(empty, toxicity.learn(empty, spark.createDataFrame([], "doc_id long, toxic int"))).count() == 0


def test_surrogates(spark, empty):
    # Invented persons and numbers.
    text = "Anna Schmidt <anna.s@mail.example.org> +1 (555) 010-9999, 10.1.2.3; Anna Schmidt"
    docs = spark.createDataFrame([(1, text), (2, "anna.s@mail.example.org"), (3, None), (4, ""), (5, "nobody here")], "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.replace_personal_data(docs, "k").collect()}
    assert got[1].kinds == {"name": 2, "email": 1, "phone": 1, "ip": 1}
    for private in ("Anna", "Schmidt", "anna.s", "010-9999", "10.1.2.3"):
        assert private not in got[1].text
    assert got[2].text in got[1].text and got[1].text.split(" <")[0] == got[1].text.split("; ")[1]
    assert (got[3].text, got[4].text, got[5].text) == (None, "", "nobody here")
    assert len({personal_data.surrogate("phone", f"555-010-{n:04}", b"k") for n in range(2000)}) == 2000
    assert personal_data.collisions(docs, "k").count() == 0
    assert personal_data.replace_personal_data(empty, "k").count() == 0


def test_licences(spark, docs):
    texts = ["RELEASED under the MIT Licence", "text\nCopyright 2020 X\n licensed under the Apache License, version 2.0 \nmore", "MIT", None, ""]
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), licences.known_texts(spark))
    assert sorted(map(tuple, found.collect())) == [(0, "MIT", True), (1, "Apache-2.0", False)]


def test_full_licences_in_any_wrapping(spark):
    def wrap(text, width):  # copyright statements stay on lines of their own
        return "\n\n".join(p if re.search(r"(?i)copyright [(\[]", p) else textwrap.fill(p, width, break_on_hyphens=False, break_long_words=False) for p in text.split("\n\n"))

    wrapped = [(name, wrap(text, width)) for name, text in licences.full_texts() for width in (44, 71, 10**6)]
    rows = [(i, text) for i, (_, text) in enumerate(wrapped)] + [(-1 - i, f"Before it.\n{text}\nBehind it.") for i, (_, text) in enumerate(wrapped)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_texts(spark)).collect()
    expected = {(i, name, True) for i, (name, _) in enumerate(wrapped)} | {(-1 - i, name, False) for i, (name, _) in enumerate(wrapped)}
    missing = expected - set(map(tuple, found))
    assert not missing, [(r, wrapped[r[0] if r[0] >= 0 else -1 - r[0]][1][:80]) for r in missing]
    assert len({(r.doc_id, r.licence) for r in found}) == len(found)


def test_notices_over_several_lines(spark):
    texts = ["Some text.\nLicensed under the\nMIT License.\nMore.", "Text.\nAll rights reserved.\nText.", "All rights\nreserved for guests."]
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), licences.known_texts(spark))
    assert sorted(map(tuple, found.collect())) == [(0, "MIT", False), (1, "All-Rights-Reserved", False)]


def test_mixing_keeps_its_limits(docs, empty):
    drawn = mixing.mix_sources(docs, max_repeats=2.0)
    assert drawn.agg(F.max("epoch")).first()[0] <= 1
    total = docs.select(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0]
    assert abs(drawn.agg(F.sum("n_words")).first()[0] - total) < 0.5 * total  # one text has half of the words
    assert drawn.where("n_words = 0 or text is null").count() == 0
    assert mixing.mix_sources(empty).count() == 0


def test_one_document_of_each_component_stays(docs, rows):
    linked = {r.doc_id: r.component_id for r in similarity_join.link_similar(docs).collect()}
    expected = {(i, t) for i, t, *_ in rows if linked[i] == i}
    kept = similarity_join.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(expected)
    assert len(expected) < len(rows) - 10
    none = docs.where("doc_id = 0").withColumn("doc_id", F.lit(None).cast("long"))
    assert [r.doc_id for r in similarity_join.without_near_copies(none).collect()] == [None]
