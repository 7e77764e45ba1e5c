"""Document quality by attention over passages.

A document is a bag of passages. Each passage is encoded from measures of its
text: kinds of characters, how words repeat, and how often which letters follow
each other, which tells fluent text from letters in disorder. Gated attention, learned from document labels alone, weighs the
passages, and the weighted sum is scored. So a document with one bad stretch can
be told from one that is bad throughout, without labelled passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import Words, mix, split_words, text_slices, word_hashes

PASSAGE_WORDS = 128
TRAINING_DOCUMENTS = 6000  # labelled documents that a model is fitted on, at most, each with all its passages
ENCODED, ATTENTION = 12, 8
EPOCHS, RATE = 400, 0.03

# Kind of each UTF-8 byte: 0 lower case and beyond ASCII, then the kinds listed, last any other symbol.
_KINDS = np.full(256, 7, np.int8)
_KINDS[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = 0
_KINDS[ord("A") : ord("Z") + 1] = 1
for _kind, _bytes in enumerate([b"0123456789", b" \t", b"\n\r", b".,;:'\"()-?", b"!"], 2):
    _KINDS[list(_bytes)] = _kind
# Pairs of neighbouring letters, whatever their case, fall into classes by a hash; -1 for any other pair of bytes.
PAIR_CLASSES = 64
PAIR_WEIGHT = 1 / 8  # of one class beside another measure, so that many weak measures don't drown the few strong ones
_LETTERS = np.zeros(256, np.int16)
_LETTERS[ord("a") : ord("z") + 1] = _LETTERS[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_PAIRS = (mix(np.arange(27 * 27, dtype=np.uint64)) % np.uint64(PAIR_CLASSES)).astype(np.int8).reshape(27, 27)
_PAIRS[0], _PAIRS[:, 0] = -1, -1
MEASURES = 8 + 4 + PAIR_CLASSES
SLICE_BYTES = 2 << 20  # of text measured at a time


def _pair_shares(words: Words, starts: np.ndarray) -> np.ndarray:
    """Share of each class of letter pairs in the passages that begin at ``starts``; short ones lean towards equal shares."""
    letters = _LETTERS[words.data]
    pairs = _PAIRS[letters[:-1], letters[1:]]
    opens = np.zeros(len(pairs) + 1, np.int32)
    opens[starts] = PAIR_CLASSES
    place = np.cumsum(opens, dtype=np.int64)[:-1][pairs >= 0] - PAIR_CLASSES + pairs[pairs >= 0]
    counts = np.bincount(place, minlength=len(starts) * PAIR_CLASSES).reshape(-1, PAIR_CLASSES) + 2
    return counts / counts.sum(1, keepdims=True)


def passage_measures(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Measures of every passage (one row each) and the text that each belongs to; every text has a passage."""
    words = split_words(column)
    counts = np.diff(words.first)
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    owner = np.repeat(np.arange(len(counts)), passages)
    part = np.arange(len(owner)) - np.repeat(np.cumsum(passages) - passages, passages)
    first = words.first[owner] + part * PASSAGE_WORDS
    last = np.minimum(first + PASSAGE_WORDS, words.first[owner + 1])
    out, full = np.zeros((len(owner), MEASURES)), last > first
    out[:, 12:] = 1 / PAIR_CLASSES
    if not full.any():
        return out, owner
    first, last = first[full], last[full]
    lo, hi = words.starts[first], words.ends[last - 1]
    size, n = (hi - lo).astype(float), (last - first).astype(float)
    kinds, cuts = _KINDS[words.data], np.stack([lo, np.minimum(hi, len(words.data) - 1)], 1).ravel()
    rows = np.empty((len(first), MEASURES))
    for kind in range(8):
        rows[:, kind] = np.add.reduceat(kinds == kind, cuts, dtype=np.int64)[::2] / size
    # Distinct words: a word's hash with the number of its passage in the low bits.
    number = np.repeat(np.arange(len(first), dtype=np.uint64), last - first)
    tagged = np.sort((word_hashes(words) << np.uint64(24)) | number)
    distinct = tagged[np.append(True, tagged[1:] != tagged[:-1])] & np.uint64((1 << 24) - 1)
    rows[:, 8] = np.bincount(distinct.astype(np.int64), minlength=len(first)) / n
    rows[:, 9] = np.log1p(n)
    rows[:, 10] = size / n / 10
    rows[:, 11] = 1
    rows[:, 12:] = _pair_shares(words, lo)
    out[full] = rows
    return out, owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Gated-attention multiple-instance model; ``scores`` gives each bag's chance of label 1."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed).normal
        self.mean, self.scale = np.zeros(MEASURES), np.ones(MEASURES)
        self.weights = [
            draw(0, 1.4 / MEASURES**0.5, (MEASURES, ENCODED)), np.zeros(ENCODED), draw(0, 0.4, (ENCODED, ATTENTION)),
            draw(0, 0.4, (ENCODED, ATTENTION)), draw(0, 0.4, ATTENTION), draw(0, 0.4, ENCODED), np.zeros(1),
        ]

    def _forward(self, x: np.ndarray, owner: np.ndarray):
        encode, bias, content, gate, attend, score, offset = self.weights
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        h = np.tanh(x @ encode + bias)
        t, s = np.tanh(h @ content), _sigmoid(h @ gate)
        a = np.exp((t * s) @ attend)
        a /= np.add.reduceat(a, starts)[owner]
        z = np.add.reduceat(a[:, None] * h, starts)
        return h, t, s, a, z, _sigmoid(z @ score + offset), starts

    def scores(self, measures: np.ndarray, owner: np.ndarray) -> np.ndarray:
        return self._forward((measures - self.mean) / self.scale, owner)[5]

    def fit(self, measures: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> AttentionModel:
        """Full-batch Adam on the cross-entropy of bag labels; ``owner`` counts up from 0."""
        self.mean, self.scale = measures.mean(0), measures.std(0) + 1e-3
        self.scale[-PAIR_CLASSES:] /= PAIR_WEIGHT
        x = (measures - self.mean) / self.scale
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for epoch in range(1, EPOCHS + 1):
            encode, _, content, gate, attend, score, _ = self.weights
            h, t, s, a, z, p, starts = self._forward(x, owner)
            error = (p - labels) / len(labels)
            to_z = error[:, None] * score
            to_a = (h * to_z[owner]).sum(1)
            to_e = a * (to_a - np.add.reduceat(a * to_a, starts)[owner])
            to_t = to_e[:, None] * attend * s * (1 - t * t)
            to_s = to_e[:, None] * attend * t * s * (1 - s)
            to_h = (a[:, None] * to_z[owner] + to_t @ content.T + to_s @ gate.T) * (1 - h * h)
            slopes = [x.T @ to_h, to_h.sum(0), h.T @ to_t, h.T @ to_s, (t * s).T @ to_e, z.T @ error, error.sum(keepdims=True)]
            for weight, slope, (m, v) in zip(self.weights, slopes, moments):
                slope = slope + 1e-5 * weight
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                weight -= RATE * (m / (1 - 0.9**epoch)) / (np.sqrt(v / (1 - 0.999**epoch)) + 1e-8)
        return self


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> AttentionModel:
    """Fit on whole labelled documents, ``TRAINING_DOCUMENTS`` of them at most, drawn by a hash of the id.

    Null ids and labels are ignored; of a repeated id the highest label counts.
    Without any labelled document the model is not fitted and scores are arbitrary.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    known = known.groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(known, "id")

    def measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                rows, owner = passage_measures(part.column("text"))
                bags = np.split(rows, np.flatnonzero(np.diff(owner)) + 1)
                data = pa.array([bag.astype("<f4").tobytes() for bag in bags], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("id").cast(pa.string()), part.column("label"), data],
                                                 ["id", "label", "passages"])

    rows = sorted(map(tuple, texts.mapInArrow(measures, "id string, label int, passages binary").collect()))
    model = AttentionModel()
    if rows:
        bags = [np.frombuffer(row[2], "<f4").reshape(-1, MEASURES).astype(float) for row in rows]
        owner = np.repeat(np.arange(len(bags)), [len(bag) for bag in bags])
        model.fit(np.concatenate(bags), owner, np.array([row[1] for row in rows], float))
    return model


def _scored(model: AttentionModel, part: pa.RecordBatch, text_col: str) -> np.ndarray:
    return model.scores(*passage_measures(part.column(text_col)))


def score_quality(docs: DataFrame, model: AttentionModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score)`` for every row of ``docs``: the chance, from 0 to 1, that its whole text is of good quality.

    Null and empty texts are scored as one passage without words; ids may be
    null or repeat. An empty table gives an empty result.
    """

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(_scored(model, part, "text"))], ["id", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(scores, f"id {kind}, score double").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, model: AttentionModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """Rows of ``docs``, all columns, whose text scores at least ``threshold``."""

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_col, SLICE_BYTES):
                yield part.filter(pa.array(_scored(model, part, text_col) >= threshold))

    return docs.mapInArrow(good, docs.schema)
