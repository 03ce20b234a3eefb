"""Find e-mail addresses, IP addresses, card numbers and phone numbers.

Strict patterns find the plain cases and always count. They miss what is written
in another way: a phone number without its country code, two card numbers side by
side. A conditional random field labels every word that holds a digit or an "@".
Neighbouring words share a potential, and so do words with the same digits or
letters anywhere in the document: the strict matches are evidence, and messages
carry it along these links until the labels agree.

The field learns from the strict matches in a sample of the documents: their words
are examples of their kind, and words no pattern touches are examples of others.
Of a match that failed as a whole, such as 32 digits in a row, nothing is learned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: kinds in the order in which spans with one start are listed
KINDS = ("email", "ip", "card", "phone")
#: most digits of one number; words beyond that start another
MOST_DIGITS = {2: 19, 3: 15}
#: a span beyond the strict ones holds a word with this probability
SURE = 0.9
#: documents that the field is trained on, about, and the longest of them in characters
TRAIN_DOCS, TRAIN_CHARS = 4096, 20_000
#: rounds of message passing, and characters of text labelled at once
ROUNDS, SLICE_CHARS = 20, 1 << 20

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_ANY = re.compile("[0-9@]")
_OTHER = len(KINDS)
_LABELS = _OTHER + 1


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(2 * n - 9 * (n > 4) for n in map(int, digits[-2::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _small(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            yield start, match.end()
            done = match.end()


def strict_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """(start, kind, end) of each strict match, and the spans that look like one at first but fail.

    Matches of one kind never overlap, and each takes the leftmost place that it can.
    """
    found, failed = [(a, 0, b) for a, b in _emails(text)] if "@" in text else [], []

    def sort_out(kind: int, match: re.Match, good: bool) -> None:
        found.append((match.start(), kind, match.end())) if good else failed.append(match.span())

    for match in _IP.finditer(text):
        sort_out(1, match, all(map(_small, match[0].split("."))))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:  # fewer characters are far from a card
            digits = _digits(match[0])
            sort_out(2, match, 14 <= len(digits) <= 19 and _luhn(digits))
    for match in _PHONE.finditer(text) if "+" in text else ():
        sort_out(3, match, 10 <= len(_digits(match[0])) <= 15)
    return sorted(found), failed


#: values of each trait of a word
_TRAITS = (21, 3, 3, 6, 4, 4, 3, 4)
_FIRST = np.cumsum((0, *_TRAITS[:-1]))


def _traits(word: str, digits: str, near: int) -> tuple[int, ...]:
    """What a word looks like, each trait as a small number."""
    letters = sum(c.isalpha() for c in word)
    dots = word.count(".")
    name, _, domain = word.partition("@")
    return (
        min(len(digits), 20), min(letters, 1) + (letters > 0 and len(word) >= 16),
        0 if "@" not in word else 1 + (name != "" and "." in domain),
        5 if dots == 3 and letters == 0 and all(p.isdecimal() and p.isascii() and _small(p) for p in word.split(".")) else min(dots, 4),
        "+(".find(word[0]) + 1 + (word[0].isalpha() and 3), ("-" in word) + 2 * (")" in word),
        0 if not 14 <= len(digits) <= 19 else 1 + _luhn(digits), near)


@dataclass
class Field:
    """The labelled words of some documents and the links between them."""

    place: np.ndarray  # row, start and end of each word
    traits: np.ndarray
    digits: np.ndarray
    label: np.ndarray  # kind of the strict match that holds the word, _OTHER for none, -1 within a failed one
    chain: np.ndarray  # pairs of neighbouring words
    skip: np.ndarray  # pairs of like words, each with the one before it

    def unary(self, weights: Weights) -> np.ndarray:
        return sum(weights.trait[column + first] for column, first in zip(self.traits.T, _FIRST))


@dataclass
class Weights:
    trait: np.ndarray  # by trait value and label
    chain: np.ndarray  # by the labels of two neighbours
    skip: np.ndarray  # for two like words that share this label

    @classmethod
    def zeros(cls) -> Weights:
        return cls(np.zeros((sum(_TRAITS), _LABELS)), np.zeros((_LABELS, _LABELS)), np.zeros(_LABELS))

    def parts(self) -> tuple[np.ndarray, ...]:
        return self.trait, self.chain, self.skip


def read_field(texts: list[tuple[int, str]]) -> tuple[Field, dict[int, list[tuple[int, int, int]]]]:
    """The field of some (row, text) pairs, and the strict matches of each row."""
    place, traits, counts, labels, chain, skip, strict = [], [], [], [], [], [], {}
    for row, text in texts:
        strict[row], failed = strict_spans(text)
        spans = sorted([*strict[row], *((a, -1, b) for a, b in failed)])
        seen, at, last_end = {}, 0, -3
        reach: list[tuple[int, int, int]] = []  # spans that may hold the next words
        for match in _WORD.finditer(text):
            word = match[0].lstrip("\"'<[{,;:=").rstrip(".,;:!?\"'>]}*#&%$")
            if not word:
                continue
            start = match.start() + match[0].index(word)
            end = start + len(word)
            near = start - last_end <= 2
            while at < len(spans) and spans[at][0] < end:
                reach.append(spans[at])
                at += 1
            reach = [s for s in reach if s[2] > start]
            kinds = [s[1] for s in reach if s[1] >= 0]
            # a word that holds a whole failed match is an example of others; a part of one is unclear
            unclear = any(s[0] < start or s[2] > end for s in reach)
            digits = _digits(word)
            if near:
                chain.append((len(place) - 1, len(place)))
                traits[-1] = (*traits[-1][:-1], traits[-1][-1] + 2)
            key = digits if len(digits) >= 4 else word.lower()
            if key in seen:
                skip.append((seen[key], len(place)))
            seen[key] = len(place)
            place.append((row, start, end))
            traits.append(_traits(word, digits, int(near)))
            counts.append(len(digits))
            labels.append(min(kinds) if kinds else -1 if unclear else _OTHER)
            last_end = end
    pairs = [np.array(p, np.int64).reshape(-1, 2) for p in (chain, skip)]
    return Field(np.array(place, np.int64).reshape(-1, 3), np.array(traits, np.int64).reshape(-1, len(_TRAITS)),
                 np.array(counts, np.int64), np.array(labels, np.int64), *pairs), strict


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def train(field: Field, steps: int = 400, rate: float = 0.2, decay: float = 1e-4) -> Weights:
    """Weights under which each word's label is likely given those of the words linked to it."""
    weights, known = Weights.zeros(), np.flatnonzero(field.label >= 0)
    if not len(known):
        return weights
    one = np.eye(_LABELS)
    label = field.label
    traits = np.zeros((len(label), sum(_TRAITS)))
    np.put_along_axis(traits, field.traits + _FIRST, 1, axis=1)
    chain, skip = (pairs[(label[pairs] >= 0).all(axis=1)] for pairs in (field.chain, field.skip))
    before, after, like = (np.zeros((len(label), _LABELS)) for _ in range(3))
    np.add.at(before, chain[:, 1], one[label[chain[:, 0]]])
    np.add.at(after, chain[:, 0], one[label[chain[:, 1]]])
    np.add.at(like, skip.ravel(), one[label[skip[:, ::-1].ravel()]])
    traits, before, after, like, target = (x[known] for x in (traits, before, after, like, one[np.maximum(label, 0)]))
    squares = [np.full(part.shape, 1e-8) for part in weights.parts()]
    for _ in range(steps):
        scores = traits @ weights.trait + before @ weights.chain + after @ weights.chain.T + like * weights.skip
        error = (_softmax(scores) - target) / len(known)
        for part, square, slope in zip(weights.parts(), squares, (
                traits.T @ error, before.T @ error + error.T @ after, (like * error).sum(axis=0))):
            slope = slope + decay * part
            square += slope ** 2
            part -= rate * slope / np.sqrt(square)
    return weights


def label_words(field: Field, weights: Weights, rounds: int = ROUNDS) -> np.ndarray:
    """The probability of each label for each word, by messages along all links; strict matches keep their label."""
    own = field.unary(weights)
    fixed = np.flatnonzero((field.label >= 0) & (field.label < _OTHER))
    own[fixed] = -30.0
    own[fixed, field.label[fixed]] = 0.0
    links = np.concatenate([field.chain, field.skip, field.chain[:, ::-1], field.skip[:, ::-1]])
    bonds = [np.exp(bond) for bond in (weights.chain, np.diag(weights.skip), weights.chain.T, np.diag(weights.skip))]
    cuts = np.cumsum([0, len(field.chain), len(field.skip), len(field.chain), len(field.skip)])
    messages = np.zeros((len(links), _LABELS))

    def beliefs() -> np.ndarray:
        return own + np.stack([np.bincount(links[:, 1], m, len(own)) for m in messages.T], axis=1)

    for _ in range(rounds if len(links) else 0):
        # a word tells its neighbour what all others say, not the neighbour itself
        sent = beliefs()[links[:, 0]] - np.roll(messages, len(links) // 2, axis=0)
        sent = np.exp(sent - sent.max(axis=1, keepdims=True))
        for a, b, bond in zip(cuts[:-1], cuts[1:], bonds):
            sent[a:b] = sent[a:b] @ bond
        messages = (messages + np.log(sent / sent.max(axis=1, keepdims=True))) / 2
    return _softmax(beliefs())


def _more_spans(field: Field, likely: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(row, start, kind, end) of likely words outside strict matches; neighbours make up one number.

    All words of a span are most likely of its kind, and one of them surely.
    """
    best, top = likely.argmax(axis=1), likely.max(axis=1)
    held = (field.label >= 0) & (field.label < _OTHER)
    near = np.zeros(len(best), dtype=bool)
    near[field.chain[:, 1]] = True
    spans: list[tuple[list[int], int, int, int, float]] = []  # place, kind, last word, digits, highest probability
    for i in np.flatnonzero((best != _OTHER) & ~held).tolist():
        kind, digits = int(best[i]), int(field.digits[i])
        if spans and near[i]:
            place, own, last, size, sure = spans[-1]
            if (own, last) == (kind, i - 1) and size + digits <= MOST_DIGITS.get(kind, 0):
                spans[-1] = ([*place[:2], int(field.place[i, 2])], kind, i, size + digits, max(sure, top[i]))
                continue
        spans.append((field.place[i].tolist(), kind, i, digits, top[i]))
    for (row, start, end), kind, _, _, sure in spans:
        if sure >= SURE:
            yield row, start, kind, end


def _find(weights: Weights):
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())]))

    def find(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(texts))]

        def settle(held: list[tuple[int, str]]) -> None:
            field, strict = read_field(held)
            spans = [(row, *span, True) for row, own in strict.items() for span in own]
            if len(field.label):
                spans += [(*span, False) for span in _more_spans(field, label_words(field, weights))]
            for row, *span in sorted(spans):
                out[row].append(dict(zip(("start", "kind", "end", "strict"), span)))

        held, size = [], 0
        for row, text in enumerate(texts):
            text = text.as_py() or ""
            if _ANY.search(text):
                held.append((row, text))
                size += len(text)
            if size > SLICE_CHARS:
                settle(held)
                held, size = [], 0
        settle(held)
        return pa.array(out, kind)

    return find


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Weights:
    """Train the field on about TRAIN_DOCS documents of at most TRAIN_CHARS characters, chosen by a hash; one task learns."""
    usable = docs.select(F.xxhash64(id_col, text_col).alias("order"), F.col(text_col).alias("text")).where(
        F.col("text").rlike("[0-9@]") & (F.char_length("text") <= TRAIN_CHARS))
    share = min(1.0, TRAIN_DOCS / max(1, usable.count()))
    chosen = usable.where(F.pmod("order", F.lit(1 << 20)) < int(share * (1 << 20)) + 1).limit(2 * TRAIN_DOCS)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = [text.as_py() for batch in batches for text in batch.column("text")]
        weights = train(read_field(list(enumerate(texts)))[0])
        yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()]) for part in weights.parts()], ["trait", "chain", "skip"])

    row = chosen.repartition(1).sortWithinPartitions("order", "text").mapInArrow(learn, "trait binary, chain binary, skip binary").first()
    weights = Weights.zeros()
    return Weights(*(np.frombuffer(bytes(row[name]), float).reshape(part.shape) for name, part in zip(
        ("trait", "chain", "skip"), weights.parts()))) if row else weights


def personal_spans(text: Column | str, weights: Weights) -> Column:
    """Spans of personal data in each text: (start, kind, end, strict) by start and kind, in characters.

    ``strict`` marks matches of the patterns; the field only adds spans, none of
    them over a strict match. A null or empty text has none.
    """
    return F.arrow_udf(_find(weights), "array<struct<start: int, kind: int, end: int, strict: boolean>>")(text)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
