"""Toxicity of texts, from embeddings of words and the pieces they are made of."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm import arrays

#: Labelled documents of each class that the model is trained on, at most.
SAMPLE_DOCUMENTS = 1500
#: Rows of the embedding table, and numbers in each.
BUCKETS = 1 << 17
DIMENSIONS = 4
#: Lengths of the word pieces that share embeddings between words.
PIECES = (3, 4, 5)
#: Words whose embeddings are averaged at a time; a text is as toxic as its worst passage.
PASSAGE_WORDS = 5

#: Occurrences in the sample that a piece needs to get an embedding.
LEAST_SEEN = 10

_ROUNDS = 60
_STEP = 0.6


class Model(NamedTuple):
    """A toxicity margin for each bucket: its embedding times the difference of the two rows
    of the softmax layer. bias: the difference of their offsets."""

    margins: np.ndarray
    bias: float


def _bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' words and passages: for each word which distinct one it is and its passage,
    the text of each passage, and the buckets of the distinct words' pieces, with the word of
    each."""
    data, bounds = arrays.utf8(pc.utf8_lower(texts))
    begin, end, first = arrays.words(data, bounds, arrays.LETTERS)
    text = arrays.text_of(first)
    _, one, which = np.unique(arrays.span_hashes(data, begin, end), return_index=True, return_inverse=True)
    count = -(-np.diff(first) // PASSAGE_WORDS)
    passage = arrays.limits(count)[:-1][text] + (np.arange(len(begin)) - first[:-1][text]) // PASSAGE_WORDS
    raw = data.tobytes()
    framed, limits = arrays.framed([raw[a:b] for a, b in zip(begin[one].tolist(), end[one].tolist())])
    buckets, words = [arrays.span_hashes(framed, limits[:-1], limits[1:])], [np.arange(len(one))]
    for size in PIECES:
        a, b, word = arrays.pieces(framed, limits, size)
        buckets.append(arrays.span_hashes(framed, a, b))
        words.append(word)
    bucket = (np.concatenate(buckets) % np.uint64(BUCKETS)).astype(np.int64)
    return which, passage, np.repeat(np.arange(len(count)), count), bucket, np.concatenate(words)


def _means(values: np.ndarray, group: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(group, values, n) / np.maximum(np.bincount(group, minlength=n), 1)


def train(texts: pa.Array, toxic: np.ndarray) -> Model:
    """Fits embeddings and softmax layer together, by gradient descent over all texts at once.
    A text's probability is at first that of its average passage and turns into that of its
    worst one, so that a long text may be toxic in one place."""
    which, passage, text, bucket, word = _bags(texts)
    n_words, n_passages, n_texts = int(which.max(initial=-1)) + 1, len(text), len(texts)
    random = np.random.default_rng(0)
    table = random.normal(0, 0.1, (DIMENSIONS, BUCKETS))
    layer = random.normal(0, 0.3, (2, DIMENSIONS))
    offset = np.zeros(2)
    weights = [table, layer, offset]
    speed = [np.zeros_like(w) for w in weights]
    per_word, per_passage = np.bincount(word, minlength=n_words), np.bincount(passage, minlength=n_passages)
    # Pieces seen a few times only can't tell anything; they stay at zero.
    known = np.bincount(bucket, np.bincount(which, minlength=n_words)[word], BUCKETS) >= LEAST_SEEN
    table *= known
    bucket, word = bucket[known[bucket]], word[known[bucket]]
    share = np.where(toxic == 1, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (1 - toxic).sum()))

    def mean(values: np.ndarray, group: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return np.bincount(group, values, len(sizes)) / np.maximum(sizes, 1)

    for turn in range(1, _ROUNDS + 1):
        vectors = np.stack([mean(mean(row[bucket], word, per_word)[which], passage, per_passage) for row in table])
        margin = (layer[1] - layer[0]) @ vectors + offset[1] - offset[0]
        sharp = 6.0 * turn / _ROUNDS
        peak = np.full(n_texts, -np.inf)
        np.maximum.at(peak, text, margin)
        attention = np.exp(sharp * (margin - peak[text]))
        attention /= np.bincount(text, attention, n_texts)[text]
        chance = 1 / (1 + np.exp(-np.bincount(text, attention * margin, n_texts)))
        slope = ((chance - toxic) * share)[text] * attention
        way = layer[1] - layer[0]
        back = np.bincount(which, (slope / np.maximum(per_passage, 1))[passage], n_words) / np.maximum(per_word, 1)
        one = np.bincount(bucket, back[word], BUCKETS)
        push = vectors @ slope
        slopes = [way[:, None] * one, np.stack([-push, push]), np.array([-slope.sum(), slope.sum()])]
        for w, g, m in zip(weights, slopes, speed):
            # Steps of one length for each array as a whole: pieces seen in few texts move
            # little, so the model can't learn single texts by heart.
            m *= 0.8
            m += g / (np.sqrt((g * g).sum()) + 1e-12)
            w -= _STEP * (1 - turn / (_ROUNDS + 1)) * m
    return Model(((layer[1] - layer[0]) @ table).astype(np.float32), float(offset[1] - offset[0]))


def toxicity(model: Model, texts: pa.Array) -> np.ndarray:
    """The probability that each text is toxic: that of its worst passage."""
    which, passage, text, bucket, word = _bags(texts)
    margins = _means(_means(model.margins[bucket], word, int(which.max(initial=-1)) + 1)[which], passage, len(text))
    worst = np.full(len(texts), -np.inf)
    np.maximum.at(worst, text, margins + model.bias)
    worst[np.isinf(worst)] = min(model.bias, -1.0)  # texts without words
    return 1 / (1 + np.exp(-worst))


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Model:
    """Trains on documents whose label `toxic` is 0 or 1, a random sample of each bounded by
    `sample`. One task trains; the driver gets the finished model, half a megabyte."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Model(np.zeros(BUCKETS, np.float32), -5.0)
    chosen = known.sampleBy("toxic", {k: min(1.0, sample / n) for k, n in sizes.items()}, seed=1)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # a bounded sample

    def fit(table: pa.Table) -> pa.Table:
        model = train(table["text"].combine_chunks(), table["toxic"].to_numpy().astype(float))
        return pa.table({"margins": pa.array([model.margins.tobytes()], pa.binary()), "bias": [model.bias]})

    row = texts.groupBy(F.lit(0).alias("all")).applyInArrow(fit, "margins binary, bias double").first()
    return Model(np.frombuffer(row["margins"], np.float32), row["bias"]) if row else Model(np.zeros(BUCKETS, np.float32), -5.0)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """The probability that each whole text is toxic.

    A word's embedding is the mean of its own and of those of its character pieces, so a
    misspelling never seen before still resembles the word it comes from. Five words at a time
    are averaged and go through a linear softmax; the worst such passage decides.

    Returns doc_id and score (0 to 1), one row for each row of docs. Null texts and those
    without words get a low score.
    """

    def judge(batches):
        for batch in arrays.small(batches):
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), pa.array(toxicity(model, batch["text"]), pa.float64())], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(judge, "doc_id long, score double")
