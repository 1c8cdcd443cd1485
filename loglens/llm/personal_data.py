"""Personal data in texts: fixed rules, and a span classifier trained without labels.

The rules find addresses and numbers in their usual form. Everything else that might be
personal data is a candidate, on which several weak labelers vote: patterns, word lists
and the words around it. None of them is right every time. Expectation-maximisation
over the votes of all documents estimates how far each can be trusted and how likely
each candidate is personal data, and a classifier learns from that to judge a span by its
shape and surroundings.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.partitioning import materialized

KINDS = ("email", "ip", "card", "phone", "learned")
Span = tuple[int, int, str]

_LOCAL = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """Matches of the fixed rules as (start, end, kind), leftmost and non-overlapping for each kind."""
    found, end = [], 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            # what stands before the sign, back to the last address or sign
            before = text[max(end, text.rfind("@", 0, m.start()) + 1):m.start()]
            local = len(before) - len(before.rstrip(_LOCAL))
            if local:
                end = m.end()
                found.append((m.start() - local, end, "email"))
    found += [(*m.span(), "ip") for m in _IP.finditer(text)
              if all(len(p) <= 3 and int(p) <= 255 for p in (p.lstrip("0") or "0" for p in m.group().split(".")))]
    found += [(*m.span(), "card") for m in _CARD.finditer(text)
              if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m.group())) <= 19 and passes_luhn(d)]
    if "+" in text:
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_digits(m.group())) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


# Candidates: runs of digits with the usual separators, and addresses whose signs are spelled out.
_NUMBER = re.compile(r"\(?[0-9](?:[ ()./-]{0,2}[0-9])++")
_AT = re.compile(r" ?[\[({] ?at ?[\])}] ?| at ", re.IGNORECASE)
_NAME_BEFORE = re.compile(r"[A-Za-z0-9._%+-]+$")
_DOT = r"(?: ?[\[({] ?dot ?[\])}] ?| dot |\.)"
_HOST_AFTER = re.compile(rf"[A-Za-z0-9-]+(?:{_DOT}[A-Za-z0-9-]+)+", re.IGNORECASE)

# Word lists of the labelers.
TOP_DOMAINS = frozenset("com org net edu gov info io co de fr es it uk us eu ch at nl be pl".split())
REACHES = frozenset("call phone tel telephone mobile cell fax sms text whatsapp ring mail email contact reach write "
                    "teléfono móvil llame correo téléphone portable appelez courriel telefon handy anruf anrufen rufnummer".split())
PERSONAL = frozenset("ssn social security passport id account iban card number licence license born birth patient customer member "
                     "cuenta pasaporte tarjeta compte passeport carte konto ausweis karte".split())
MEASURES = frozenset("order page pages version isbn issn doi figure table total price eur usd euro euros dollars kg km cm mm mb gb bytes "
                     "rows items units percent score line lines chapter year since until".split())
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Candidate:
    """A span that may be personal data, with up to 40 characters before and 20 after it."""

    start: int
    end: int
    text: str
    before: str
    after: str

    @property
    def spelled(self) -> bool:
        return not self.text[-1].isdigit() or any(c.isalpha() for c in self.text)

    def words(self) -> list[str]:
        return [w.lower() for w in [*_WORD.findall(self.before)[-4:], *_WORD.findall(self.after)[:2]]]


def candidates(text: str) -> list[Candidate]:
    """Spans outside the rules' findings that have the form of a number or of a spelled-out address."""
    spans = []
    for m in _NUMBER.finditer(text):
        start, end = m.span()
        if end - start >= 7 and 7 <= len(_digits(m.group())) <= 19 and not text[start - 1:start].isalnum() and not text[end:end + 1].isalnum():
            spans.append((start, end))
    for m in _AT.finditer(text):
        name = _NAME_BEFORE.search(text, max(0, m.start() - 64), m.start())
        host = _HOST_AFTER.match(text, m.end(), m.end() + 255)
        if name and host:
            spans.append((name.start(), host.end()))
    if not spans:
        return []
    known = rule_spans(text)
    return [Candidate(a, b, text[a:b], text[max(0, a - 40):a], text[b:b + 20])
            for a, b in sorted(spans) if not any(s < b and a < e for s, e, _ in known)]


def _pattern_phone(c: Candidate) -> int:
    return 1 if re.fullmatch(r"\(?0?[0-9]{2,4}\)?[ ./-]{1,2}[0-9]{3,4}[ .-]?[0-9]{2,4}(?:[ .-]?[0-9]{2,4})?", c.text) else 0


def _pattern_identity(c: Candidate) -> int:
    return 1 if re.fullmatch(r"[0-9]{3}-[0-9]{2}-[0-9]{4}", c.text) else 0


def _pattern_date(c: Candidate) -> int:
    return -1 if re.fullmatch(r"(?:[0-9]{4}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4})(?:[ ./-].*)?", c.text) else 0


def _pattern_plain_number(c: Candidate) -> int:
    return -1 if c.text.isdigit() or re.fullmatch(r"[0-9]+\.[0-9]+|[0-9]{1,3}(?: [0-9]{3})+", c.text) else 0


def _pattern_spelled_signs(c: Candidate) -> int:
    return 0 if not c.spelled else 1 if re.search(r"[\[({] ?(?:at|dot)|\bdot\b", c.text, re.IGNORECASE) else -1


def _gazetteer_domain(c: Candidate) -> int:
    return 0 if not c.spelled else 1 if _WORD.findall(c.text.lower())[-1:] and _WORD.findall(c.text.lower())[-1] in TOP_DOMAINS else -1


def _gazetteer_measure(c: Candidate) -> int:
    return -1 if MEASURES.intersection(c.words()) else 0


def _context_reach(c: Candidate) -> int:
    return 1 if REACHES.intersection(c.words()) else 0


def _context_person(c: Candidate) -> int:
    return 1 if PERSONAL.intersection(c.words()) else 0


def _context_silent(c: Candidate) -> int:
    return 0 if (REACHES | PERSONAL).intersection(c.words()) else -1


#: Each votes 1 (personal), -1 (not) or 0 (no opinion).
LABELERS: tuple[Callable[[Candidate], int], ...] = (
    _pattern_phone, _pattern_identity, _pattern_date, _pattern_plain_number, _pattern_spelled_signs,
    _gazetteer_domain, _gazetteer_measure, _context_reach, _context_person, _context_silent)


def votes(c: Candidate) -> str:
    """The labelers' votes as one letter each: ``+``, ``-`` or ``0``."""
    return "".join("0+-"[labeler(c)] for labeler in LABELERS)


def estimate(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability that candidates with each pattern of votes are personal data.

    ``patterns`` counts the candidates of every pattern. Each labeler has a table of how
    often it gives each vote on personal data and on the rest. It starts from the belief
    that votes are right three times out of four, worth ten candidates, so labelers that
    hardly ever vote keep about that weight.
    """
    if not patterns:
        return {}
    names = sorted(patterns)
    seen = np.array([[["0+-".index(v) == i for i in range(3)] for v in p] for p in names], float)  # pattern, labeler, vote
    n = np.array([patterns[p] for p in names], float)
    belief = 10 * np.array([[0.6, 0.3, 0.1], [0.6, 0.1, 0.3]])  # personal or not, vote
    table, prior = np.repeat((belief / belief.sum(1, keepdims=True))[:, None], len(LABELERS), 1), 0.5
    share = np.zeros(len(names))
    for _ in range(rounds):
        odds = np.einsum("plv,lv->p", seen, np.log(table[0]) - np.log(table[1])) + np.log(prior / (1 - prior))
        share = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        for side, weight in enumerate((share * n, (1 - share) * n)):
            counts = np.einsum("p,plv->lv", weight, seen) + belief[side]
            table[side] = counts / counts.sum(1, keepdims=True)
        prior = float((share @ n + 5) / (n.sum() + 10))
    return dict(zip(names, share.tolist(), strict=True))


FEATURES = 1 << 12


def _features(text: str, before: str, after: str) -> np.ndarray:
    """Hashed numbers of what describes a span: its shape in pieces, its digits and the words around it."""
    c = Candidate(0, len(text), text, before, after)
    shape = "^" + re.sub(r"[A-Za-z]+", "a", re.sub(r"[0-9]", "9", text)) + "$"
    named = [shape, f"n{len(_digits(text))}", *(shape[i:i + 4] for i in range(len(shape) - 3)),
             *(f"w{w}" for w in c.words()), *(f"e{w.lower()}" for w in _WORD.findall(text)[-1:])]
    return np.unique([zlib.crc32(f.encode()) % FEATURES for f in named])


@dataclass(frozen=True)
class Classifier:
    """Logistic weights of the features; a span is reported from ``threshold`` on."""

    weights: np.ndarray
    bias: float
    threshold: float

    def score(self, text: str, before: str, after: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[_features(text, before, after)].sum() + self.bias, -30, 30))))


def train(spans: list[tuple[str, str, str]], personal: list[float], threshold: float = 0.7, epochs: int = 30) -> Classifier:
    """Fit the classifier to spans (text, before, after) and how likely each is personal data.

    Without spans it reports nothing.
    """
    if not spans:
        return Classifier(np.zeros(FEATURES), -10.0, threshold)
    rows, target = [_features(*s) for s in spans], np.array(personal)
    flat, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    weights, squares, bias = np.zeros(FEATURES), np.full(FEATURES, 1e-8), 0.0
    for _ in range(10 * epochs):
        miss = 1 / (1 + np.exp(-np.clip(np.bincount(owner, weights[flat], len(rows)) + bias, -30, 30))) - target
        slope = np.bincount(flat, miss[owner], FEATURES) / len(rows) + 1e-4 * weights
        squares += slope ** 2
        weights -= 0.2 * slope / np.sqrt(squares)
        bias -= 0.5 * miss.mean()
    return Classifier(weights, float(bias), threshold)


_SPAN = "struct<start:int,end:int,kind:string>"
_CANDIDATE = "struct<start:int,end:int,text:string,before:string,after:string,votes:string>"


def _arrow(fields: str) -> pa.DataType:
    """The Arrow type of an array of one of the structs above."""
    pairs = (f.split(":") for f in fields.removeprefix("struct<").removesuffix(">").split(","))
    return pa.list_(pa.struct([(name, pa.int32() if kind == "int" else pa.string()) for name, kind in pairs]))


def _first_reading(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by the rules' ``spans`` and the ``candidates`` with their votes."""
    docs = docs.drop("spans", "candidates")
    rest = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column("text")]
            spans = [[{"start": a, "end": b, "kind": k} for a, b, k in rule_spans(t)] for t in texts]
            maybe = [[{"start": c.start, "end": c.end, "text": c.text, "before": c.before, "after": c.after, "votes": votes(c)}
                      for c in candidates(t)] for t in texts]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(spans, _arrow(_SPAN)), pa.array(maybe, _arrow(_CANDIDATE))],
                                             [*rest, "spans", "candidates"])

    empty = docs.select(*rest, F.lit(None).cast(f"array<{_SPAN}>").alias("spans"), F.lit(None).cast(f"array<{_CANDIDATE}>").alias("candidates"))
    return docs.mapInArrow(run, empty.schema)


def find_personal_data(docs: DataFrame, threshold: float = 0.7, sample: int = 20_000) -> DataFrame:
    """Replace ``text`` by ``spans``: an array of (start, end, kind) in code points, end exclusive.

    Kinds are those of the rules and ``learned``. Whole texts are read, once. The labelers'
    reliability comes from the candidates of all documents, the classifier from at most
    ``sample`` of them. Null and empty texts have no spans; repeated rows are read like any
    other; columns named ``spans`` or ``candidates`` are replaced; an empty table gives an
    empty result.
    """
    read = materialized(_first_reading(docs), "personal-data")
    rest = [c for c in read.columns if c not in ("spans", "candidates")]
    found = read.select(F.explode("candidates").alias("c")).select("c.*")
    # at most three votes to the power of the labelers' number, however many documents
    likely = estimate(dict(found.groupBy("votes").count().toPandas().itertuples(index=False)))
    drawn = found.orderBy(F.xxhash64("text", "before", "after"), "text", "before", "after").limit(sample).select("text", "before", "after", "votes").toPandas()
    model = train(list(drawn[["text", "before", "after"]].itertuples(index=False)), [likely[v] for v in drawn.votes], threshold)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for known, maybe in zip(batch.column("spans").to_pylist(), batch.column("candidates").to_pylist(), strict=True):
                learned = [{"start": c["start"], "end": c["end"], "kind": "learned"} for c in maybe
                           if model.score(c["text"], c["before"], c["after"]) >= model.threshold]
                spans.append(sorted([*known, *learned], key=lambda s: (s["start"], KINDS.index(s["kind"]))))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(spans, _arrow(_SPAN))], [*rest, "spans"])

    return read.mapInArrow(add, read.drop("candidates").schema)
