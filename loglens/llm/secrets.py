"""Secret scanning: fixed rules, and a character convolutional network for what they miss.

The network reads every long token together with the characters around it. It learns
from tokens that the rules confirmed (an assignment to a password or key, an access
key id) against ordinary long tokens, and reports a token only above a threshold that
is set on held-back findings to keep a chosen recall.
"""

from __future__ import annotations

import copy
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.partitioning import materialized

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Candidates: tokens of 12 characters or more with a digit, and of 16 or more without.
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])(?:(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{12,}|[A-Za-z0-9+/_=-]{16,})")
KINDS = ("assign", "access", "hex", "learned")

LEFT, INSIDE, RIGHT, TAPS, FILTERS = 16, 48, 8, 4, 24
_WIDTH = LEFT + INSIDE + RIGHT
_SYMBOLS = 40  # digits, letters by case group, punctuation, white space, anything else, nothing
Span = tuple[int, int, str]


def rule_spans(text: str) -> list[Span]:
    """Matches of the fixed rules as (start, end, kind), leftmost and non-overlapping for each kind."""
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    # a run of hexadecimal digits is one match, so asking for 16 of them is the same as dropping shorter matches
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _symbol(char: str) -> int:
    if char.isascii():
        if char.isdigit():
            return int(char)
        if char.isalpha():  # hexadecimal letters stand apart from the rest
            return 10 + "abcdef".index(char) if char in "abcdef" else 16 + "ABCDEF".index(char) if char in "ABCDEF" else 22 + char.isupper() + 2 * (char.lower() in "aeiou")
        return 26 + "+/_=-.:\"' \n".find(char) if char in "+/_=-.:\"' \n" else 37
    return 38


_TABLE = np.array([_symbol(chr(i)) for i in range(128)], np.int16)


def windows(text: str, start: int, end: int) -> np.ndarray:
    """The token with its surroundings as rows of symbol numbers; a long token gives several.

    Symbols inside the token are numbered apart from those around it.
    """
    rows = []
    for at in range(start, end, INSIDE):
        row = np.full(_WIDTH, _SYMBOLS - 1, np.int16)
        low, stop = max(0, at - LEFT), min(len(text), at + INSIDE, end)
        piece = np.frombuffer(text[low:min(len(text), stop + RIGHT)].encode("utf-32-le"), np.uint32)
        symbols = np.where(piece < 128, _TABLE[np.minimum(piece, 127)], 38)
        symbols[max(0, start - low):stop - low] += _SYMBOLS
        row[LEFT - (at - low):][:len(symbols)] = symbols
        rows.append(row)
    return np.stack(rows)


@dataclass
class Network:
    """One convolution over symbols, its maximum over the window, and a logistic output."""

    kernel: np.ndarray  # (taps, symbols, filters)
    bias: np.ndarray
    out: np.ndarray
    offset: float
    threshold: float = 2.0  # above any probability: reports nothing

    def _maxima(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = x.shape[1] - TAPS + 1
        sums = sum(self.kernel[t][x[:, t:t + places]] for t in range(TAPS)) + self.bias
        return np.maximum(sums.max(1), 0), sums.argmax(1)

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate([_sigmoid(self._maxima(x[i:i + 512])[0] @ self.out + self.offset) for i in range(0, len(x), 512)])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train(examples: np.ndarray, labels: np.ndarray, recall: float = 0.98, epochs: int = 12, seed: int = 3) -> Network:
    """Fit the network; every fifth example is held back for the threshold.

    The outputs are calibrated on the held-back examples (a logistic curve over the raw
    output), and the threshold is the highest that still finds ``recall`` of the secrets
    among them. Without examples of both kinds, or fewer than
    20 secrets, the network reports nothing.
    """
    random = np.random.default_rng(seed)
    net = Network(random.normal(0, 0.1, (TAPS, 2 * _SYMBOLS, FILTERS)), np.zeros(FILTERS), random.normal(0, 0.1, FILTERS), 0.0)
    if labels.sum() < 20 or labels.all():
        return net
    held = np.arange(len(labels)) % 5 == 0
    x, y = examples[~held], labels[~held].astype(float)
    moments = [np.zeros_like(p) for p in (net.kernel, net.bias, net.out)]
    for _ in range(epochs):
        _learn(net, x, y, y.mean(), moments, random)
    truth = labels[held].astype(float)
    _calibrate(net, _logit(net.score(examples[held])), truth, np.ones(len(truth)))
    secrets = np.sort(net.score(examples[held])[truth == 1])
    net.threshold = float(secrets[int((1 - recall) * len(secrets))]) if len(secrets) else 2.0
    return net


def _learn(net: Network, x: np.ndarray, y: np.ndarray, share: float, moments: list[np.ndarray], random: np.random.Generator) -> None:
    """Go over the examples once in random order; both kinds weigh the same, ``share`` being that of secrets."""
    weight = np.where(y == 1, 0.5 / share, 0.5 / (1 - share))
    order = random.permutation(len(x))
    for batch in np.array_split(order, max(1, len(x) // 64)):
        top, where = net._maxima(x[batch])
        error = (_sigmoid(top @ net.out + net.offset) - y[batch]) * weight[batch] / len(batch)
        back = error[:, None] * net.out * (top > 0)
        slope = np.zeros_like(net.kernel)
        for t in range(TAPS):  # only the place of a filter's maximum carries its error
            np.add.at(slope[t], (np.take_along_axis(x[batch], where + t, 1), np.arange(FILTERS)), back)
        for value, gradient, moment in zip((net.kernel, net.bias, net.out), (slope, back.sum(0), top.T @ error), moments, strict=True):
            moment *= 0.9
            moment += gradient
            value -= 0.2 * moment
        net.offset -= 0.2 * error.sum()


def _calibrate(net: Network, raw: np.ndarray, truth: np.ndarray, times: np.ndarray) -> tuple[float, float]:
    """Fit a logistic curve over raw outputs, each seen so many ``times``, and build it into the network."""
    clipped, slope, shift = np.clip(raw, -12, 12), 1.0, 0.0
    for _ in range(200):
        miss = (_sigmoid(slope * clipped + shift) - truth) * times / times.sum()
        slope, shift = max(0.1, slope - 0.02 * (miss * clipped).sum()), shift - 0.1 * miss.sum()
    net.out, net.offset = net.out * slope, net.offset * slope + shift
    return slope, shift


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-9, 1 - 1e-9)
    return np.log(p / (1 - p))


def labelled_findings(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of all long tokens, and whether a rule confirmed them as a secret.

    Each confirmed one is also shown without the words before it, so that the network
    learns what a secret looks like and not only how it is introduced. Tokens that are
    hexadecimal only by rule are neither confirmed nor ordinary and stay out.
    """
    rows, labels = [], []
    for text in dict.fromkeys(texts):
        spans = rule_spans(text)
        for m in _TOKEN.finditer(text):
            kinds = {k for a, b, k in spans if a < m.end() and m.start() < b}
            if kinds == {"hex"}:
                continue
            view = windows(text, m.start(), m.end())
            rows.append(view)
            labels += [bool(kinds)] * len(view)
            if kinds:
                bare = view.copy()
                bare[:, :LEFT] = _SYMBOLS - 1
                rows.append(bare)
                labels += [True] * len(view)
    return (np.concatenate(rows) if rows else np.empty((0, _WIDTH), np.int16)), np.array(labels, bool)


def _examples(docs: DataFrame) -> DataFrame:
    """The different windows of all long tokens in all texts, and whether each is a secret."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text in batch.column("text"):
                views, labels = labelled_findings([text.as_py() or ""])
                found.update(zip(map(bytes, views.astype(np.uint8)), labels.tolist(), strict=True))
            views, labels = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(views, pa.binary()), pa.array(labels, pa.bool_())], ["view", "secret"])

    return docs.select("text").mapInArrow(run, "view binary, secret boolean").distinct()


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for part, examples in zip(batch.column("part").to_pylist(), batch.column("examples"), strict=True):
            views = np.frombuffer(b"".join(examples.values.field("view").to_pylist()), np.uint8)
            yield part, views.reshape(-1, _WIDTH).astype(np.int16), np.array(examples.values.field("secret").to_pylist(), float)


def train_on(docs: DataFrame, recall: float = 0.98, epochs: int = 12, part_size: int = 20_000, seed: int = 3) -> Network:
    """Train on the findings in all texts, as :func:`train` does on a few.

    The examples are dealt by their hashes into parts of about ``part_size``. In each epoch every
    part goes on from the same network by itself, and the mean of what they learned is the next one.
    A fifth of the examples is held back; the threshold comes from all of these, with raw outputs
    rounded down to hundredths.
    """
    random = np.random.default_rng(seed)
    net = train(np.empty((0, _WIDTH), np.int16), np.empty(0, bool), seed=seed)
    examples = materialized(_examples(docs), "secret-examples")
    n, n_secrets = examples.agg(F.count("*"), F.count_if("secret")).first()
    if n_secrets < 20 or n_secrets == n:
        return net
    share, n_parts = n_secrets / n, -(-n // part_size)
    place = F.xxhash64("view")
    dealt = examples.select(F.struct("view", "secret").alias("example"), (F.pmod(place, F.lit(5)) == 0).alias("held"),
                            F.pmod(F.floor(place / 5), F.lit(n_parts)).cast("int").alias("part"))
    packed = materialized(dealt.repartition(n_parts, "part").groupBy("part", "held").agg(F.sort_array(F.collect_list("example")).alias("examples")),
                          "secret-parts")
    for seeds in random.integers(2**31, size=epochs).tolist():
        def learn(batches: Iterator[pa.RecordBatch], start: Network = net, seeds: int = seeds) -> Iterator[pa.RecordBatch]:
            for part, x, y in _parts(batches):
                own = copy.deepcopy(start)
                _learn(own, x, y, share, [np.zeros_like(p) for p in (own.kernel, own.bias, own.out)], np.random.default_rng([seeds, part]))
                weights = np.concatenate([own.kernel.ravel(), own.bias, own.out, [own.offset]])
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([len(x)]), pa.array([weights.tobytes()])], ["part", "n", "weights"])

        learned = sorted(packed.where("NOT held").mapInArrow(learn, "part long, n long, weights binary").collect())
        mean = np.average([np.frombuffer(r["weights"]) for r in learned], axis=0, weights=[r["n"] for r in learned])
        kernel, bias, out, offset = np.split(mean, np.cumsum([net.kernel.size, FILTERS, FILTERS]))
        net = Network(kernel.reshape(net.kernel.shape), bias, out, float(offset[0]))

    def outputs(batches: Iterator[pa.RecordBatch], net: Network = net) -> Iterator[pa.RecordBatch]:
        for _, x, y in _parts(batches):
            yield pa.RecordBatch.from_arrays([pa.array(np.floor(100 * _logit(net.score(x))).astype(np.int32)), pa.array(y == 1)], ["raw", "secret"])

    counts = packed.where("held").mapInArrow(outputs, "raw int, secret boolean").groupBy("raw", "secret").count().orderBy("raw", "secret").collect()
    raw, truth, times = (np.array(column, float) for column in zip(*counts, strict=True)) if counts else np.empty((3, 0))
    if truth.any():
        slope, shift = _calibrate(net, raw / 100, truth, times)
        found = np.cumsum(times * truth)
        net.threshold = float(_sigmoid(slope * raw[np.searchsorted(found, int((1 - recall) * found[-1]), "right")] / 100 + shift))
    return net


def find_spans(text: str, network: Network) -> list[Span]:
    """Spans of the rules, and of tokens that only the network takes for secrets."""
    spans = rule_spans(text)
    if network.threshold <= 1:
        tokens = [m.span() for m in _TOKEN.finditer(text) if not any(a < m.end() and m.start() < b for a, b, _ in spans)]
        if tokens:
            views = [windows(text, *t) for t in tokens]
            scores, ends = network.score(np.concatenate(views)), np.cumsum([len(v) for v in views])
            best = [s.max() for s in np.split(scores, ends[:-1])]
            spans += [(*t, "learned") for t, s in zip(tokens, best, strict=True) if s >= network.threshold]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_secrets(docs: DataFrame, network: Network) -> DataFrame:
    """Replace ``text`` by ``spans``: an array of (start, end, kind) in code points, end exclusive.

    Whole texts are read; null and empty ones have no spans. A column ``spans`` is replaced.
    """
    docs = docs.drop("spans")
    rest = [c for c in docs.columns if c != "text"]
    kind = "array<struct<start:int,end:int,kind:string>>"
    inner = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("start", "end", "kind"), s, strict=True)) for s in find_spans(t.as_py() or "", network)]
                     for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(spans, inner)], [*rest, "spans"])

    return docs.mapInArrow(run, docs.drop("text").withColumn("spans", F.lit(None).cast(kind)).schema)


def redact(docs: DataFrame, network: Network, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mark``; overlapping spans give one."""
    names = docs.columns

    def clean(text: str | None) -> str | None:
        parts, at = [], 0
        for start, end, _ in find_spans(text or "", network):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([clean(t.as_py()) for t in batch.column("text")], pa.string())
            yield pa.RecordBatch.from_arrays([texts if c == "text" else batch.column(c) for c in names], names)

    return docs.mapInArrow(run, docs.schema)
