"""Language of texts, from known words first and pieces of words where those fail."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.llm import arrays

#: Labelled documents of each language that the model is learnt from, about (a random sample of
#: whole texts); a language with fewer keeps them all.
SAMPLE_DOCUMENTS = 20_000
#: Words and pieces that the model keeps for each language, most frequent first.
KEPT_WORDS = 20_000
KEPT_PIECES = 40_000
#: Labelled documents of each language that tell its usual share of typical words, about.
USUAL_DOCUMENTS = 1000
#: Longest piece of a word, in characters.
PIECE = 5
UNKNOWN = "und"


class Model(NamedTuple):
    """Log frequencies by language. tables: for words, then for pieces from the longest to
    single characters, the sorted hashes and a row of log frequencies for each. usual: the
    median share of words typical of a language in its documents."""

    languages: list[str]
    tables: list[tuple[np.ndarray, np.ndarray]]
    usual: np.ndarray


def learn(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Model:
    """Learns word and piece frequencies from documents with a language. What reaches the
    driver is bounded by the numbers of languages and of words and pieces kept for each."""
    known = docs.where("lang is not null and text is not null").select("lang", F.lower("text").alias("text"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if any(n > sample for n in sizes.values()):
        known = known.sampleBy("lang", {lang: min(1.0, sample / n) for lang, n in sizes.items()}, seed=1)

    def count_words(batches):
        for batch in arrays.small(batches):
            data, bounds = arrays.utf8(batch["text"])
            begin, end, first = arrays.words(data, bounds, arrays.LETTERS)
            langs, code = np.unique(np.array(batch["lang"].to_pylist(), object), return_inverse=True)
            keys = arrays.span_hashes(data, begin, end) + code[arrays.text_of(first)].astype(np.uint64)
            _, one, n = np.unique(keys, return_index=True, return_counts=True)
            raw = data.tobytes()
            words = [raw[a:b] for a, b in zip(begin[one].tolist(), end[one].tolist())]
            yield pa.record_batch([pa.array(langs[code[arrays.text_of(first)[one]]], pa.string()), pa.array(words, pa.binary()), pa.array(n, pa.int64())], names=["lang", "word", "n"])

    def count_pieces(batches):
        for batch in batches:
            data, bounds = arrays.framed(batch["word"].to_pylist())
            n, langs = batch["n"].to_numpy(), np.array(batch["lang"].to_pylist(), object)
            for size in range(1, PIECE + 1):
                begin, end, word = arrays.pieces(data, bounds, size)
                columns = [pa.array(langs[word], pa.string()), pa.array(np.full(len(word), size), pa.int32()), pa.array(arrays.span_hashes(data, begin, end).view(np.int64)), pa.array(n[word])]
                yield pa.record_batch(columns, names=["lang", "size", "hash", "n"])

    def hashed(batches):
        for batch in batches:
            words = batch["word"].to_pylist()
            data, bounds = np.frombuffer(b"".join(words), np.uint8), arrays.limits(np.array([len(w) for w in words], np.int64))
            hashes = arrays.span_hashes(data, bounds[:-1], bounds[1:])
            yield pa.record_batch([batch["lang"], pa.array(np.zeros(len(words)), pa.int32()), pa.array(hashes.view(np.int64)), batch["n"]], names=["lang", "size", "hash", "n"])

    words = known.mapInArrow(count_words, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = _most_frequent(words, ["lang"], KEPT_WORDS).checkpoint()
    kind = "lang string, size int, hash long, n long"
    pieces = words.mapInArrow(count_pieces, kind).groupBy("lang", "size", "hash").agg(F.sum("n").alias("n"))
    rows = words.mapInArrow(hashed, kind).union(_most_frequent(pieces, ["lang", "size"], KEPT_PIECES)).toPandas()
    languages = sorted(rows["lang"].unique())
    tables = []
    for size in [0, *range(PIECE, 0, -1)]:
        part = rows[rows["size"] == size]
        hashes, at = np.unique(part["hash"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
        counts = np.full((len(hashes), len(languages)), 0.5)
        np.add.at(counts, (at, np.searchsorted(languages, part["lang"].to_numpy(object))), part["n"].to_numpy())
        tables.append((hashes, np.log(counts / counts.sum(axis=0)).astype(np.float32)))
    model = Model(languages, tables, np.ones(len(languages)))

    def shares(batches):
        for batch in arrays.small(batches):
            yield pa.record_batch([batch["lang"], pa.array(predict(model, batch["text"])[2])], names=["lang", "share"])

    if languages:
        some = known.sampleBy("lang", {lang: min(1.0, USUAL_DOCUMENTS / min(n, sample)) for lang, n in sizes.items()}, seed=2)
        for lang, share in some.mapInArrow(shares, "lang string, share double").groupBy("lang").agg(F.median("share")).collect():
            if lang in languages:
                model.usual[languages.index(lang)] = share
    return model


def _most_frequent(rows: DataFrame, by: list[str], n: int) -> DataFrame:
    """The n rows with the largest count for each key, and those equal to the last of them
    left out beyond n by their order."""
    rest = [c for c in rows.columns if c not in (*by, "n")]
    order = Window.partitionBy(*by).orderBy(F.desc("n"), *rest)
    return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n).drop("place")


def _found(hashes: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which of the hashes the table has, and where."""
    known = table[0]
    if not len(known):
        return np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return known[at] == hashes, at


def _typical(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether each language has the words or pieces of these rows, and at least a tenth as
    often as the language that has them most."""
    logs = table[rows]
    often = logs >= logs.max(axis=1, keepdims=True) - np.log(10)
    return often & (logs > table.min(axis=0)) if table.shape[1] > 1 else often


def _scores(model: Model, words: list[bytes], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log frequency of each distinct word in each language, and how far it is typical of it
    (0 to 1). A word that the model doesn't know gets the mean over its places, each scored by
    the longest known piece there; pieces under three characters are typical of nothing."""
    known, at = _found(hashes, model.tables[0])
    out, typical = np.zeros((2, len(words), len(model.languages)), np.float32)
    if known.any():
        out[known] = model.tables[0][1][at[known]]
        typical[known] = _typical(model.tables[0][1], at[known])
    unseen = np.flatnonzero(~known)
    if len(unseen):
        data, bounds = arrays.framed([words[i] for i in unseen.tolist()])
        (sums, own), places = np.zeros((2, len(unseen), len(model.languages))), np.zeros(len(unseen))
        done = np.zeros(len(data), bool)
        for size, table in zip(range(PIECE, 0, -1), model.tables[1:]):
            begin, end, word = arrays.pieces(data, bounds, size)
            found, where = _found(arrays.span_hashes(data, begin, end), table)
            new = found & ~done[begin]
            done[begin[new]] = True
            places += np.bincount(word[new], minlength=len(unseen))
            for k in range(len(model.languages)):
                sums[:, k] += np.bincount(word[new], table[1][where[new], k], len(unseen))
            if size >= 3 and new.any():
                of = _typical(table[1], where[new])
                for k in range(len(model.languages)):
                    own[:, k] += np.bincount(word[new], of[:, k], len(unseen))
            if size == 3:
                long = np.bincount(word, minlength=len(unseen))
        out[unseen] = sums / np.maximum(places, 1)[:, None]
        typical[unseen] = own / np.maximum(long, 1)[:, None]
    return out, typical


def predict(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each text, the index of its likeliest language (-1: no letters), that language's
    probability, the share of words typical of it, and the number of words."""
    data, bounds = arrays.utf8(pc.utf8_lower(texts))
    begin, end, first = arrays.words(data, bounds, arrays.LETTERS)
    hashes, one, at = np.unique(arrays.span_hashes(data, begin, end), return_index=True, return_inverse=True)
    raw = data.tobytes()
    scores, typical = _scores(model, [raw[a:b] for a, b in zip(begin[one].tolist(), end[one].tolist())], hashes)
    text, n = arrays.text_of(first), len(texts)
    sums = np.stack([np.bincount(text, scores[at, k], n) for k in range(len(model.languages))], axis=1)
    odds = np.exp(sums - sums.max(axis=1, keepdims=True))
    best = sums.argmax(axis=1)
    chance = 1 / odds.sum(axis=1)
    n_words = np.diff(first)
    share = np.bincount(text, typical[at, best[text]], n) / np.maximum(n_words, 1)
    plain = arrays.limits((data >= 0x61) & (data <= 0x7A))[bounds]
    for i in np.flatnonzero(np.diff(plain) == 0).tolist():  # few texts have no letter of a to z
        if not any(map(str.isalpha, texts[i].as_py() or "")):
            best[i], chance[i] = -1, 0.0
    return best, chance, share, n_words


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """The language of every whole text.

    Each word adds its log frequency in each language; a word that the model doesn't know
    falls back to the pieces it is made of, from five characters down to one. The language
    with the largest sum wins, and its probability among the model's languages is the score.

    Returns doc_id, lang_pred and score, one row for each row of docs. Null texts and those
    without letters get `und` and 0; so does everything if the model has no languages.
    """

    def guess(batches):
        for batch in arrays.small(batches):
            best, chance = predict(model, batch["text"])[:2] if model.languages else (np.full(len(batch), -1), np.zeros(len(batch)))
            names = np.array([*model.languages, UNKNOWN], object)[best]
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), pa.array(names, pa.string()), pa.array(chance, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(guess, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """The documents, all their columns unchanged, whose language is clear: it is found with at
    least this probability, and enough of the words are typical of it.

    The probability alone is near 1 for any longer text, also for one in a language that the
    model doesn't know. The share of typical words doesn't grow with length; it must reach three
    quarters of the language's usual share, halfway between a text all in that language and one
    half in it, less the largest standard deviation that a share of so few words can have. A
    model without languages rejects nothing.
    """
    if not model.languages:
        return docs

    def keep(batches):
        for batch in arrays.small(batches):
            best, chance, share, n_words = predict(model, batch["text"])
            enough = 0.75 * model.usual[best] - 0.5 / np.sqrt(np.maximum(n_words, 1))
            yield batch.filter(pa.array((best >= 0) & (chance >= least) & (share >= enough)))

    return docs.mapInArrow(keep, docs.schema)
