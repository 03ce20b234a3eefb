"""Text quality by logistic regression over hashed word n-grams, trained with FTRL-proximal updates.

Each word counts as itself and by its outline: letters reduced to their case,
other characters kept, at both ends of the word. Single words, outlines and
pairs of them are hashed into one weight table of fixed size. A score is the
sparse dot product of a text's n-gram shares with the weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.words import SPACED, Words, find_words, mix, row_slices

#: weights; the last one is the intercept
SLOTS = 1 << 18
#: most labelled texts that a model is trained on
TRAIN_ROWS = 8192
EPOCHS, BATCH = 3, 16
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1e-4, 1e-3
#: shares of a text's words are small numbers; this brings them near one
SCALE = 4.0

_U = np.uint64
_OUTLINE = np.arange(256, dtype=np.uint64)
_OUTLINE[97:123] = _OUTLINE[128:] = ord("a")
_OUTLINE[65:91] = ord("A")
_OUTLINE[48:58] = ord("0")


def ngram_slots(words: Words) -> np.ndarray:
    """A row of weight slots for each word: itself, its outline, and both with the word before."""
    own = words.hashes()
    last = words.end - 1
    ends = (words.start, np.minimum(words.start + 1, last), np.maximum(last - 1, words.start), last)
    outline = np.zeros(len(words), dtype=np.uint64)
    for at in ends:
        outline = (outline << _U(8)) | _OUTLINE[words.data[at]]
    begins = np.zeros(len(words), dtype=bool)
    begins[words.first[:-1][words.first[:-1] < len(words)]] = True
    same = np.zeros(len(words), dtype=np.uint64)
    same[1:] = own[1:] == own[:-1]

    def with_previous(x: np.ndarray, extra: np.ndarray | int = 0) -> np.ndarray:
        before = np.zeros_like(x)
        before[1:] = x[:-1]
        before[begins] = 0
        return mix(before) + x + extra

    grams = (own, mix(outline) ^ _U(1), with_previous(own) ^ _U(2), with_previous(outline, same << _U(40)) ^ _U(3))
    return np.stack([(mix(g) % _U(SLOTS - 1)).astype(np.int64) for g in grams], axis=1)


def _rows(texts: pa.Array) -> Iterator[tuple[Words, np.ndarray]]:
    for _, _, data, bounds in row_slices(texts):
        words = find_words(data, bounds, SPACED)
        yield words, ngram_slots(words)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def train(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Weights of a model for labels 0 and 1, by per-coordinate FTRL-proximal steps over the texts in order."""
    samples = []
    for words, slots in _rows(texts):
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            slot, count = np.unique(slots[a:b], return_counts=True)
            samples.append((np.append(slot, SLOTS - 1).astype(np.int32),
                            np.append(count * (SCALE / max(1, b - a)), 1.0).astype(np.float32)))
    z, n = np.zeros(SLOTS), np.zeros(SLOTS)

    def weights(slot=slice(None)) -> np.ndarray:
        own = z[slot]
        return np.where(np.abs(own) <= L1, 0, -(own - np.sign(own) * L1) / ((BETA + np.sqrt(n[slot])) / ALPHA + L2))

    for _ in range(EPOCHS):
        for (slot, value), label in zip(samples, labels):
            w = weights(slot)
            gradient = (_sigmoid(w @ value) - label) * value
            sigma = (np.sqrt(n[slot] + gradient ** 2) - np.sqrt(n[slot])) / ALPHA
            z[slot] += gradient - sigma * w
            n[slot] += gradient ** 2
    return weights().astype(np.float32)


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "label") -> np.ndarray:
    """Train on a table of at most TRAIN_ROWS texts with labels 0 and 1, in one task; no rows give zero weights.

    Rows with a null label are left out; a null text is an empty one. The table is
    made in parallel, and only its rows move to the training task.
    """
    rows = labelled.select(F.coalesce(text_col, F.lit("")).alias("text"), F.col(label_col).cast("int").alias("label")).where(
        "label is not null").withColumn("order", F.xxhash64("text")).repartition(1).sortWithinPartitions("order", "label")

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            table = pa.Table.from_batches(held)
            weights = train(table["text"].combine_chunks(), table["label"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], ["weights"])

    found = rows.mapInArrow(trained, "weights binary").first()
    return np.frombuffer(found["weights"], dtype=np.float32) if found else np.zeros(SLOTS, dtype=np.float32)


def scorer(weights: np.ndarray) -> Callable[[Column | str], Column]:
    """A function from a text column to scores from 0 to 1; a null or wordless text gets the intercept's score."""

    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for words, slots in _rows(texts):
            total = np.concatenate([[0], np.cumsum(weights[slots].sum(axis=1, dtype=np.float64))])
            sums = total[words.first[1:]] - total[words.first[:-1]]
            out.append(_sigmoid(sums * SCALE / np.maximum(1, words.counts()) + weights[-1]))
        return pa.array(np.concatenate(out), pa.float64())

    return F.arrow_udf(score, "double")


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", held_out: Column | None = None) -> np.ndarray:
    """Fit a model to labelled documents, TRAIN_ROWS of them at most, chosen by a hash of their id.

    ``held_out`` says which labels may not be used.
    """
    usable = labels.where(F.col(label).isNotNull())
    if held_out is not None:
        usable = usable.where(~held_out)
    chosen = usable.select("doc_id", F.col(label).alias("_label")).orderBy(F.xxhash64("doc_id"), "doc_id", "_label").limit(TRAIN_ROWS)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # TRAIN_ROWS rows of two numbers
    return fit(rows, label_col="_label")
