"""Toxicity by non-negative positive-unlabelled learning.

Only confirmed toxic texts and unlabelled ones are needed. The risk of calling a text
clean is estimated on the unlabelled texts and corrected by the share of toxic ones
among them, the class prior; where the corrected part turns negative, the model has
begun to memorise, and the step goes the other way.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BREAK = re.compile(r"[\W\d_]+")
GRAMS = (4, 5, 6)


@dataclass(frozen=True)
class Model:
    """Weights of the word parts that tell toxic texts; ``bias`` is the log odds without any."""

    parts: tuple[str, ...]
    weights: np.ndarray
    bias: float


def plain(text: str | None) -> str:
    """The text's words in lower case, with a space before and after each."""
    return f" {_BREAK.sub(' ', (text or '').lower()).strip()} "


def _parts(word: str) -> set[str]:
    word = f" {word} "
    return {word[i:i + n] for n in GRAMS for i in range(len(word) - n + 1)} | {word}


def _document_counts(texts: list[str], among: Counter | None = None) -> Counter:
    """In how many texts each word part occurs; given ``among``, of those parts only."""
    counts: Counter = Counter()
    for text in texts:
        found = set().union(*map(_parts, set(text.split())))
        counts.update(found if among is None else (p for p in found if p in among))
    return counts


class _Features:
    """Damped counts of the chosen parts, relative to the text's length."""

    def __init__(self, parts: tuple[str, ...]) -> None:
        self.finder, self.size = ahocorasick.Automaton(), len(parts)
        for i, part in enumerate(parts):
            self.finder.add_word(part, i)
        self.finder.make_automaton()

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        found = np.fromiter((i for _, i in self.finder.iter(text)), np.int64) if self.size else np.empty(0, np.int64)
        which, counts = np.unique(found, return_counts=True)
        return which, np.log1p(counts) / np.sqrt(max(20, text.count(" ") - 1))


def train(toxic: list[str | None], unlabelled: list[str | None], prior: float, steps: int = 300,
          parts_at_most: int = 4_000) -> Model:
    """Fit the model; without toxic texts it calls everything clean.

    Word parts are kept if they are in clearly more toxic texts (three standard
    deviations) than the unlabelled texts lead to expect.
    """
    toxic, unlabelled = [plain(t) for t in dict.fromkeys(toxic)], [plain(t) for t in unlabelled]
    if not toxic or not unlabelled:
        return Model((), np.empty(0), -10.0)
    in_toxic = Counter({p: n for p, n in _document_counts(toxic).items() if n >= 2})
    in_others = _document_counts(unlabelled, in_toxic)
    ratio = len(toxic) / len(unlabelled)
    surplus = {p: (n - in_others[p] * ratio) / np.sqrt(in_others[p] * ratio + 1) for p, n in in_toxic.items()}
    parts = tuple(sorted((p for p, z in surplus.items() if z >= 3), key=lambda p: (-surplus[p], p))[:parts_at_most])
    scale = np.array([max(0.0, np.log((in_toxic[p] + 0.5) / (len(toxic) + 1) * (len(unlabelled) + 1) / (in_others[p] + 0.5)))
                      for p in parts])
    features = _Features(parts)

    def rows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = [features(t) for t in texts]
        row = np.repeat(np.arange(len(found)), [len(i) for i, _ in found])
        column = np.concatenate([i for i, _ in found]).astype(np.int64)
        return row, column, np.concatenate([x for _, x in found]) * scale[column]

    sides = [(rows(toxic), len(toxic)), (rows(unlabelled), len(unlabelled))]
    weights, first, second = np.zeros(len(parts) + 1), np.zeros(len(parts) + 1), np.zeros(len(parts) + 1)
    for step in range(1, steps + 1):
        positive, other = (np.bincount(r, x * weights[c], n) + weights[-1] for (r, c, x), n in sides)
        clean_risk = np.logaddexp(0, other).mean() - prior * np.logaddexp(0, positive).mean()
        if clean_risk >= 0:  # logistic loss: the two terms of the toxic texts add up to a line
            pulls = np.full(len(positive), -prior / len(positive)), _sigmoid(other) / len(other)
        else:
            pulls = prior * _sigmoid(positive) / len(positive), -_sigmoid(other) / len(other)
        slope = np.append(sum(np.bincount(c, x * pull[r], len(parts)) for ((r, c, x), _), pull in zip(sides, pulls, strict=True))
                          + 1e-5 * weights[:-1], sum(p.sum() for p in pulls))
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        weights -= 0.05 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return Model(parts, weights[:-1] * scale, float(weights[-1]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train_on(docs: DataFrame, labels: DataFrame, toxic_at_most: int = 2_000, unlabelled_at_most: int = 4_000,
             longest: int = 20_000) -> Model:
    """Train on a bounded sample: so many confirmed toxic and unlabelled documents.

    Texts of up to ``longest`` characters are drawn first. Where they are too few, longer
    ones follow from the shortest on, while the sample stays below the size that it could
    have without them.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or
    null). The class prior is the share of toxic rows among all labelled ones.
    """
    marked = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = marked.agg(F.avg("toxic")).first()[0] or 0.0
    texts = docs.select("doc_id", "text", F.char_length("text").alias("length")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    order = [F.greatest(F.col("length"), F.lit(longest)), F.xxhash64("doc_id"), F.col("doc_id"), F.col("length")]
    earlier = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)

    def drawn(among: DataFrame, at_most: int, confirmed: bool) -> DataFrame:
        few = among.select("doc_id", "length").orderBy(*order).limit(at_most)
        return (few.withColumn("before", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
                .where(F.col("before") < at_most * longest)
                .select("doc_id", "length", F.lit(confirmed).alias("confirmed")).distinct())

    toxic = drawn(texts.join(marked.where("toxic = 1"), "doc_id", "left_semi"), toxic_at_most, True)
    sample = toxic.union(drawn(texts, unlabelled_at_most, False))
    rows = texts.join(F.broadcast(sample), ["doc_id", "length"]).select("confirmed", "text").toPandas()
    rows = rows.sort_values(["confirmed", "text"])  # the same model in every run
    return train(rows.text[rows.confirmed].to_list(), rows.text[~rows.confirmed].to_list(), min(float(prior), 0.95))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, of every whole ``text``; null counts as empty.

    A column named ``toxicity`` is replaced.
    """
    docs = docs.drop("toxicity")
    weights, bias = model.weights, model.bias

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = _Features(model.parts)
        for batch in batches:
            odds = [bias + float(x @ weights[i]) for i, x in (features(plain(t.as_py())) for t in batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_sigmoid(np.array(odds, float)))],
                                             [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(run, docs.withColumn("toxicity", F.lit(0.0)).schema)
