"""Surrogates in place of personal data."""

from __future__ import annotations

import hashlib
import hmac
import re
import secrets
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Common given names by script and gender. One of them gets another one of its list.
GIVEN_NAMES = {
    "latin female": (
        "Agnes Alice Amelia Anna Anne Barbara Beatrice Birgit Camille Carla Carmen Caroline Catherine Charlotte Claire Clara "
        "Claudia Daniela Diana Elena Elisabeth Emily Emma Eva Gabriela Hannah Helen Isabel Jennifer Jessica Johanna Julia "
        "Karin Katharina Laura Lena Lucia Margaret Maria Marie Marta Monika Nicole Nina Olivia Patricia Paula Petra Rachel "
        "Sabine Sandra Sara Sarah Silvia Sofia Sophie Susanne Teresa Ursula Valentina Victoria"
    ),
    "latin male": (
        "Adam Alejandro Alexander Andreas Antonio Benjamin Bernd Carlos Charles Christian Christopher Daniel David Diego "
        "Dieter Edward Emil Fabian Felix Fernando Frank Friedrich George Hans Hugo Jakob James Javier Johannes John Jonas "
        "Jorge Joseph Juan Karl Klaus Laurent Louis Lukas Manuel Markus Martin Matthew Michael Miguel Nicolas Oliver Pablo "
        "Patrick Paul Pedro Peter Philippe Pierre Richard Robert Sebastian Stefan Stephen Thomas Tobias William Wolfgang"
    ),
    "cyrillic female": "Анна Вера Дарья Екатерина Елена Ирина Мария Наталья Нина Ольга Светлана Татьяна",
    "cyrillic male": "Александр Алексей Антон Борис Виктор Дмитрий Иван Игорь Максим Михаил Павел Сергей",
    "greek female": "Άννα Βασιλική Ελένη Ειρήνη Κατερίνα Μαρία Σοφία",
    "greek male": "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Πέτρος Σπύρος",
}

#: Titles that announce a name, in the languages of the texts.
TITLES = set("Mr Mrs Ms Miss Dr Prof Herr Frau Señor Señora Monsieur Madame".split())

#: Phrases that announce a name.
ANNOUNCED = "[Nn]ame is|[Nn]ame:|[Cc]ontact:|[Cc]ontact person:|[Ss]igned|[Ss]incerely,|[Rr]egards,|[Aa]ttn:|heiße|Ansprechpartner:|Grüßen,|m'appelle|me llamo|[Nn]ombre:|[Nn]om:"

#: What may stand between two words of a name.
JOINTS = {" ", "-", *(f" {x} " for x in ("von", "von der", "zu", "van", "van de", "van der", "de", "de la", "del", "di", "da", "du"))}

#: Letters that change places with one another only, so that surrogates stay pronounceable and
#: keep their script and case.
LETTERS = [
    "aeiou", "bcdfghjklmnpqrstvwxyz",
    "àáâäãèéêëìíîïòóôöõùúûü", "çñßÿ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ",
]

_CLASSES = ["0123456789", *LETTERS, *("".join(c.upper() for c in x if len(c.upper()) == 1 and c.upper() != c) for x in LETTERS)]
_PLACES = {c: (k, i) for k, letters in enumerate(_CLASSES) for i, c in enumerate(letters)}
_HEX = {c: (-1, i) for i, c in enumerate("0123456789abcdef")}
_NAMES = {name: kind for kind, names in GIVEN_NAMES.items() for name in names.split()}

# Every pattern below reads a bounded stretch from each place where it is tried, or reads a long
# stretch once, so that the time grows with the length of the text alone.
_CAPITALISED = re.compile("(?<![^\\W\\d_])[^\\W\\d_a-zà-öø-ÿа-яα-ω][^\\W\\d_]+")
_ANNOUNCED = re.compile(f"(?:{ANNOUNCED})\\s")
_ADDRESSED = re.compile(rf"({_CAPITALISED.pattern}(?:[ -]{_CAPITALISED.pattern}){{1,2}})[ ]?[,:<(]{{1,2}}[ ]?\Z")
_SECRET = re.compile(r"""AKIA[0-9A-Z]{16}\b|(?<=password=)\S+|(?<=token[ ]=[ ]")[^"\n]+|(?<=token=)[\w-]{16,}""", re.ASCII)
_USER = re.compile(r"[\w.+%-]+")
_HOST = re.compile(r"@[\w-]+(?:\.[\w-]+)+")
_NUMBER = re.compile(r"[+(]{0,2}\d+", re.ASCII)
_IBAN = re.compile(r"\b[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?\b", re.ASCII)
_NUMBERS = re.compile(
    r"""(?P<ip>(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d))
    |(?P<ssn>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))
    |(?P<phone>(?<![\w+])(?:
        (?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}   # +1 (555) 010-9999
        |\+\d(?:[ .()/-]{0,2}\d){7,14}                                   # +49 30 1234567
        |(?<![,.])\(?0\d{1,4}\)?[ /-](?:\d{5,8}|\d{3,4}(?:[ -]\d{2,4}){1,3})        # 030 12345678, 020 7946 0958
        |0\d(?:[ .-]\d\d){4}                                            # 01 23 45 67 89
      )(?!\d))
    |(?P<card>(?<![\d-])(?:\d[ -]?){12,18}\d(?![\d-]))
    """,
    re.VERBOSE | re.ASCII,
)


def _stream(key: bytes, *parts: str) -> bytes:
    return hmac.new(key, "\0".join(parts).encode(), hashlib.sha512).digest()


def _moved(values: list[int], sizes: list[int], noise: Callable[[int, str], bytes]) -> list[int]:
    """Other values below the same sizes, different for different values and never the same ones.

    A keyed Feistel network mixes the values, the first is raised by one, and the network is run
    backwards. What lies between a mixing and its reverse leaves nothing where it was."""
    values, half = list(values), (len(values) + 1) // 2

    def turn(number: int, sign: int) -> None:
        own, other = (slice(0, half), slice(half, None)) if number % 2 == 0 else (slice(half, None), slice(0, half))
        steps = noise(number, ",".join(map(str, values[other])))
        values[own] = [(v + sign * int.from_bytes(steps[2 * i : 2 * i + 2])) % n for i, (v, n) in enumerate(zip(values[own], sizes[own]))]

    for number in range(4):
        turn(number, 1)
    values[0] = (values[0] + 1) % sizes[0]
    for number in reversed(range(4)):
        turn(number, -1)
    return values


def _permuted(text: str, key: bytes, kind: str, places: dict[str, tuple[int, int]] = _PLACES, classes: list[str] = _CLASSES) -> str:
    """Another text of the same shape: every character moves within its class. Different texts
    of one shape always get different surrogates."""
    at = [i for i, c in enumerate(text) if c in places]
    if not at:
        return text
    shape = "".join(chr(0x100 + places[c][0]) if c in places else c for c in text)

    def noise(turn: int, fixed: str) -> bytes:
        return hashlib.shake_256(_stream(key, kind, shape, str(turn), fixed)).digest(2 * len(at))

    values = _moved([places[text[i]][1] for i in at], [len(classes[places[text[i]][0]]) for i in at], noise)
    out = list(text)
    for i, v in zip(at, values):
        out[i] = classes[places[text[i]][0]][v]
    return "".join(out)


def _checks(digits: str) -> bool:
    """Whether the last digit is the card number's check digit."""
    total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits))))
    return total % 10 == 0


def _card(text: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", text)
    front = _permuted(digits[:-1], key, "card")
    if _checks(digits):  # stays valid; the front alone keeps surrogates apart
        last = next(d for d in "0123456789" if _checks(front + d))
    else:
        last = _permuted(digits[-1], key, "card " + digits[:-1])
        while _checks(front + last):
            last = str((int(last) + 1) % 10)
    new = iter(front + last)
    return re.sub(r"\d", lambda _: next(new), text)


def _iban(text: str, key: bytes) -> str:
    """Another account number of the same country and bank format, with valid check digits."""
    own = text.replace(" ", "")
    front = _permuted(own[4:], key, "iban")
    new = iter(f"{own[:2]}{98 - _remainder(front + own[:2] + '00'):02}{front}")
    return re.sub(r"\w", lambda _: next(new), text)


def _remainder(text: str) -> int:
    """The account number modulo 97, letters counting from 10; 1 when its check digits are right."""
    return int("".join(str(int(c, 36)) for c in text)) % 97


def _ip(text: str, key: bytes) -> str:
    values = [int(x) for x in text.split(".")]
    if max(values) > 255:
        return _permuted(text, key, "ip")
    return ".".join(map(str, _moved(values, [256] * 4, lambda turn, fixed: _stream(key, "ip", str(turn), fixed))))


@lru_cache(64)
def _renamed(kind: str, key: bytes) -> dict[str, str]:
    """Each given name of a list with the next one in a keyed order: never itself, and never
    one surrogate for two names."""
    names = sorted(GIVEN_NAMES[kind].split(), key=lambda name: _stream(key, kind, name))
    return dict(zip(names, [*names[1:], names[0]]))


def _name(text: str, key: bytes) -> str:
    """Each word of the name by itself, so that a surname repeated alone stays the same one."""

    def other(word: re.Match) -> str:
        return _renamed(_NAMES[word[0]], key)[word[0]] if word[0] in _NAMES else _permuted(word[0], key, "name")

    return _CAPITALISED.sub(other, text)


def surrogate(kind: str, text: str, key: bytes) -> str:
    """The surrogate of an entity: the same for the same text, different for different ones."""
    if kind == "card":
        return _card(text, key)
    if kind == "ip":
        return _ip(text, key)
    if kind == "iban":
        return _iban(text, key)
    if kind == "name":
        return _name(text, key)
    if kind == "email":
        user, _, host = text.lower().rpartition("@")
        host, _, top = host.rpartition(".")
        return f"{_permuted(user, key, 'user')}@{_permuted(host, key, 'host')}.example.{top}"
    if kind == "secret" and re.fullmatch("[0-9a-f]+", text):
        return _permuted(text, key, kind, _HEX, ["0123456789abcdef"])
    return _permuted(text, key, kind)


class Entity(NamedTuple):
    """A piece of personal data: where it stands in the text, and its kind."""

    start: int
    end: int
    kind: str


def _addresses(text: str) -> Iterator[Entity]:
    at = text.find("@")
    while at >= 0:
        user = _USER.match(text[max(0, at - 64) : at][::-1])
        host = user and _HOST.match(text, at)
        if host:
            yield Entity(at - user.end(), host.end(), "email")
        at = text.find("@", host.end() if host else at + 1)


def _numbers(text: str) -> Iterator[Entity]:
    for found in _IBAN.finditer(text):
        own = found[0].replace(" ", "")
        if _remainder(own[4:] + own[:4]) == 1:
            yield Entity(*found.span(), "iban")
    done = 0
    for hint in _NUMBER.finditer(text):
        digit = hint.end() - len(hint[0].lstrip("+("))
        for start in sorted({hint.start(), digit}):
            if start >= done and (found := _NUMBERS.match(text, start)):
                yield Entity(*found.span(), found.lastgroup)
                done = found.end()


def _names(text: str, contacts: list[Entity]) -> Iterator[Entity]:
    """Persons: after a title or a phrase that announces one, in front of an address or phone
    number, spelt out in an email address, or with a common given name. Once a person is known,
    each of these names is found alone as well."""
    words = [found.span() for found in _CAPITALISED.finditer(text)]
    starts = [start for start, _ in words]
    known: set[str] = set()

    def name(i: int, most: int = 3) -> Entity:
        last = i
        while last + 1 < len(words) and last + 1 < i + most and text[words[last][1] : words[last + 1][0]] in JOINTS:
            last += 1
        known.update(w for start, end in words[i : last + 1] if len(w := text[start:end]) > 2 and w not in _NAMES)
        return Entity(words[i][0], words[last][1], "name")

    i = 0
    while i < len(words):
        word = text[slice(*words[i])]
        if word in TITLES and i + 1 < len(words) and text[words[i][1] : words[i + 1][0]] in (" ", ". "):
            i += 1
        elif word not in _NAMES:
            i += 1
            continue
        titled, given = word in TITLES, i
        while given < min(len(words) - 1, i + 3) and text[slice(*words[given])] in _NAMES:  # given names, and one surname
            given += 1
        found = name(i, max(given - i + 1, 2 * titled))
        yield found
        i = max(i + 1, bisect_left(starts, found.end))
    for phrase in _ANNOUNCED.finditer(text):
        i = bisect_left(starts, phrase.end())
        if i < len(words) and starts[i] == phrase.end():
            yield name(i)
    for contact in contacts:
        if before := _ADDRESSED.search(text[max(0, contact.start - 80) : contact.start]):
            yield name(bisect_left(starts, max(0, contact.start - 80) + before.start(1)))
        if spelt := re.match(r"([a-z]{2,})[._-]([a-z]{3,})@", text[contact.start : contact.end].lower()):
            both = [part.capitalize() for part in spelt.groups()]
            if " ".join(both) in text:
                known.update(both)
    for start, end in words if known else ():
        if text[start:end] in known:
            yield Entity(start, end, "name")


def entities(text: str) -> list[Entity]:
    """The personal data of a text, in order and without overlaps; of two pieces that start
    together, the longer one."""
    found = [*_addresses(text), *_numbers(text)]
    names = list(_names(text, [x for x in found if x.kind in ("email", "phone")]))
    if "=" in text or "AKIA" in text:
        found += [Entity(*x.span(), "secret") for x in _SECRET.finditer(text)]
    out: list[Entity] = []
    for one in sorted([*found, *names], key=lambda x: (x.start, -x.end)):
        if not out or one.start >= out[-1].end:
            out.append(one)
    return out


def replaced(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with surrogates, and how many of each kind it got."""
    parts, at, counts = [], 0, {}
    for start, end, kind in entities(text):
        counts[kind] = counts.get(kind, 0) + 1
        parts += [text[at:start], surrogate(kind, text[start:end], key)]
        at = end
    return "".join([*parts, text[at:]]), counts


def configured_key(spark: SparkSession) -> str:
    """The key in spark.tallyspark.surrogateSecret. Where that is unset, a random key that is kept
    nowhere: nobody can undo such surrogates, and the next run gives others."""
    return spark.conf.get("spark.tallyspark.surrogateSecret", None) or secrets.token_hex(32)


def _secret(key: str) -> bytes:
    if not key:
        raise ValueError("surrogates need a secret key: whoever knows it can undo them")
    return key.encode()


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replaces personal data and credentials in every whole text by surrogates.

    Email and IP addresses, card, phone, account and social security numbers, names and
    credentials get a surrogate of the same type and format; common given names keep their gender,
    all names their script. Surrogates depend on the entity and the key alone, so one person stays
    one person across documents and runs, without any table to look up. The permutations behind
    them never leave an entity as it was, nor give two of one format the same surrogate;
    `collisions` looks for what else could be confused. Keep the key secret, as it undoes them.

    Returns doc_id, text, n_replaced, and kinds (a map from kind to how many), one row for
    each row of docs, repeated ones included; other columns are ignored. Null texts stay null,
    empty ones empty. The time grows with the length of a text, whatever it holds.
    """
    secret = _secret(key)
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_replaced", pa.int64()), ("kinds", pa.map_(pa.string(), pa.int64()))])

    def replace(batches):
        for batch in batches:
            done = [(None, {}) if text is None else replaced(text, secret) for text in batch["text"].to_pylist()]
            texts, counts = zip(*done) if done else ((), ())
            sums = [sum(x.values()) for x in counts]
            columns = [batch["doc_id"].cast(pa.int64()), pa.array(texts, pa.string()), pa.array(sums, pa.int64()), pa.array([list(x.items()) for x in counts], schema.field("kinds").type)]
            yield pa.record_batch(columns, schema=schema)

    return docs.select("doc_id", "text").mapInArrow(replace, "doc_id long, text string, n_replaced long, kinds map<string,long>")


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """The documents with surrogates in their texts, all other columns unchanged."""
    secret, place = _secret(key), docs.columns.index("text")

    def replace(batches):
        for batch in batches:
            texts = [None if text is None else replaced(text, secret)[0] for text in batch["text"].to_pylist()]
            yield batch.set_column(place, "text", pa.array(texts, batch.schema.field("text").type))

    return docs.mapInArrow(replace, docs.schema)


def collisions(docs: DataFrame, key: str) -> DataFrame:
    """Surrogates that stand for two or more entities, or that are themselves an entity of some
    document: rows of surrogate and n_entities. Choose another key if one matters."""
    secret = _secret(key)

    def pairs(batches):
        for batch in batches:
            found = {(e.kind, one.lower() if e.kind == "email" else one) for text in batch["text"].to_pylist() if text for e in entities(text) for one in [text[e.start : e.end]]}
            rows = [(text, surrogate(kind, text, secret)) for kind, text in found]
            yield pa.record_batch([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], names=["entity", "surrogate"])

    found = docs.select("text").mapInArrow(pairs, "entity string, surrogate string").distinct()
    both = found.select("surrogate", "entity").union(found.select(F.col("entity").alias("surrogate"), "entity"))
    return both.groupBy("surrogate").agg(F.countDistinct("entity").alias("n_entities")).where("n_entities > 1")
