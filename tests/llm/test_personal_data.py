"""Personal data is found and cannot be told from its surrogate. All persons and numbers are made up
for the tests."""

from __future__ import annotations

import random
import string
import time

import pytest

from tallyspark.llm import personal_data


@pytest.mark.parametrize(
    ("text", "private"),
    [
        ("Anna Schmidt left. Schmidt came back.", ["Anna", "Schmidt"]),
        ("Dr. Xenia van der Berg, and later Berg alone", ["Xenia", "Berg"]),
        ("Zlatko Horvat <zh@example.org> wrote; Horvat", ["Zlatko", "Horvat", "zh@"]),
        ("write to yusuf.demir@example.org, as Yusuf Demir said. Demir!", ["yusuf", "Yusuf", "Demir"]),
        ("My name is Jaroslav Novak. Novak it is.", ["Jaroslav", "Novak"]),
        ("Иван Петров и Петров", ["Иван", "Петров"]),
        ("call 030 12345678 or +49 30 1234567", ["12345678", "1234567"]),
        ("+33 1 23 45 67 89, 01 23 45 67 89, 020 7946 0958, (555) 010-9999", ["23 45", "7946", "010-9999"]),
        ("IBAN DE89 3704 0044 0532 0130 00 and DE89370400440532013000", ["3704", "0532"]),
        ("from (97.51.17.173), card 4111 1111 1111 1111, 078-05-1120", ["97.51", "4111 1111", "078-05"]),
        ('token = "04dbebab91ab85687d33" and password=hunter22', ["04dbebab", "hunter22"]),
    ],
)
def test_private_pieces_are_replaced(text, private):
    for key in (b"k", b"other"):
        new, _ = personal_data.replaced(text, key)
        assert not [piece for piece in private if piece in new], new
        assert len(new.split()) == len(text.split())


def test_ordinary_text_stays():
    for text in ["In May 05 2020, at 2016-05-03 12:30, 1,000 000 000 of 3.14159", "The house of Lords. Der Baum. AB12 3456", "a@b", "@home", ""]:
        assert personal_data.replaced(text, b"k") == (text, {})


def test_one_person_stays_one(spark):
    new, kinds = personal_data.replaced("Anna Schmidt met Paul Weber. Schmidt and Weber, Anna and Paul.", b"k")
    first, second = new.split(". ")
    (anna, schmidt), (paul, weber) = (pair.split() for pair in first.split(" met "))
    assert second == f"{schmidt} and {weber}, {anna} and {paul}." and kinds == {"name": 6}
    assert len({anna, schmidt, paul, weber}) == 4
    women, men = (personal_data.GIVEN_NAMES[f"latin {x}"].split() for x in ("female", "male"))
    assert anna in women and paul in men


@pytest.mark.parametrize(
    ("kind", "texts"),
    [
        ("name", [a + b + c for a in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" for b in "aeiou" for c in "bcdfglmnrst"]),
        ("name", [n for names in personal_data.GIVEN_NAMES.values() for n in names.split()]),
        ("phone", [f"0{n} 12345" for n in range(10, 99)]),
        ("ip", [f"10.0.{a}.{b}" for a in range(40) for b in range(50)]),
        ("ssn", [f"078-05-{n:04}" for n in range(2000)]),
    ],
)
def test_surrogates_differ_from_all_originals(kind, texts):
    for key in (b"tallyspark", b"k"):
        new = [personal_data.surrogate(kind, text, key) for text in texts]
        assert len(set(new)) == len(set(texts))
        assert not [text for text, other in zip(texts, new) if text == other]


def test_account_numbers_stay_valid():
    new = personal_data.surrogate("iban", "GB82 WEST 1234 5698 7654 32", b"k")
    assert personal_data.surrogate("iban", new, b"k") != new and new[:2] == "GB" and new[4] == " "
    assert [e.kind for e in personal_data.entities(f"to {new} now")] == ["iban"]


@pytest.mark.parametrize("unit", ["x1Y", "a@", "1", "1 ", "(", "Anna ", "+1", "AB12", "a.", "1-", "x@a.a."])
def test_long_texts_take_no_longer_for_their_length(unit):
    text = unit * (400_000 // len(unit))
    began = time.process_time()
    personal_data.entities(text)
    assert time.process_time() - began < 5


def test_long_word_takes_a_second():
    text = "".join(random.Random(1).choices(string.ascii_letters + string.digits, k=1_000_000))
    began = time.process_time()
    personal_data.replaced(text, b"k")
    assert time.process_time() - began < 3


def test_odd_rows(spark):
    rows = [(1, "Anna Weber", "x", 1), (1, "Anna Weber", "x", 1), (None, None, None, None), (2, "", "y", 2), (3, "Anna. " * 50_000, "z", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kinds string, n_replaced int")
    got = personal_data.replace_personal_data(docs, "k").collect()
    assert sorted((r.doc_id or 0, r.n_replaced) for r in got) == [(0, 0), (1, 1), (1, 1), (2, 0), (3, 50_000)]
    kept = personal_data.with_surrogates(docs, "k")
    assert kept.columns == docs.columns and kept.drop("text").exceptAll(docs.drop("text")).isEmpty()
    with pytest.raises(ValueError):
        personal_data.replace_personal_data(docs, "")
    assert personal_data.configured_key(spark) != personal_data.configured_key(spark)
