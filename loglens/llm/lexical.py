"""Ranked lexical search of documents for every item of a list of texts.

Documents that hold the same terms of an item share a presence mask. The best score that a
mask allows follows from its terms alone, so documents are scored mask by mask, from the
most promising one on, until no other mask can reach the best documents found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.ordering import running_totals
from loglens.operators.partitioning import materialized
from loglens.operators.ranking import top_n_per_group

#: A term: a run of ASCII letters, digits and any characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Documents whose masks are grouped together, and masks that are scored together at first.
GROUPED, STEP = 4_096, 32
_LAST_ID = (1 << 63) - 1


def term_lists(items: DataFrame) -> DataFrame:
    """``item_id`` and its distinct ``terms``; rows of one ``item_id`` form one item."""
    folded = F.translate(F.col("text"), UPPER, LOWER)
    words = items.select("item_id", F.explode(F.regexp_extract_all(folded, F.lit(TERM), F.lit(0))).alias("term"))
    return words.distinct().groupBy("item_id").agg(F.sort_array(F.collect_list("term")).alias("terms"))


def _term_counts(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``doc_id``, ``n`` (all terms of the text) and the numbers and ``counts`` of those in ``vocabulary``."""
    numbers = {term.encode(): i for i, term in enumerate(vocabulary)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text").cast(pa.large_binary()):
                words = (text.as_py() or b"").translate(_FOLD).split()
                known = {numbers[w]: c for w, c in Counter(words).items() if w in numbers}
                sizes.append(len(words))
                terms.append(list(known.keys()))
                counts.append(list(known.values()))
            ints = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, ints),
                                              pa.array(counts, ints)], ["doc_id", "n", "terms", "counts"])

    return docs.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>").where("n > 0")


class _Best:
    """The ``k`` best documents of one item so far: highest score first, then smallest id."""

    def __init__(self, k: int) -> None:
        self.k, self.scores, self.ids = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """A score below this one can't get in."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        keep = scores >= self.least
        scores, ids = np.append(self.scores, scores[keep]), np.append(self.ids, ids[keep])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


def _score_by_masks(counts: np.ndarray, norms: np.ndarray, ids: np.ndarray, weights: np.ndarray, best: _Best) -> None:
    """Offer to ``best`` what documents (columns of ``counts``) may reach it by their terms (rows)."""
    present = counts > 0
    packed = np.ascontiguousarray(np.packbits(present, axis=0).T)
    _, first, mask = np.unique(packed.view(f"S{packed.shape[1]}").ravel(), return_index=True, return_inverse=True)
    most = counts.max(1)
    # a term counts most where it is frequent and the document short
    bounds = (weights * ((1_000_000_000 * most) // (1_000 * most + 8 * norms.min()))).astype(float) @ present[:, first]
    order = np.argsort(-bounds, kind="stable")
    turn = np.empty_like(order)
    turn[order] = np.arange(len(order))
    by_turn = np.argsort(turn[mask], kind="stable")
    ends = np.cumsum(np.bincount(turn[mask]))
    at, step = 0, STEP
    while at < len(order) and bounds[order[at]] >= best.least:
        stop = min(at + step, len(order))
        members = by_turn[ends[at - 1] if at else 0:ends[stop - 1]]
        tf = counts[:, members]
        best.add(weights @ ((1_000_000_000 * tf) // (1_000 * tf + 8 * norms[members])), ids[members])
        at, step = stop, 2 * step


def _search(index: DataFrame, items: list[tuple[int | None, list[int]]], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The best ``k`` documents of each item in every partition of ``index``."""
    wanted = [np.array(terms, np.int64) for _, terms in items]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k) for _ in wanted]
        for batch in batches:
            for piece in (batch.slice(at, GROUPED) for at in range(0, batch.num_rows, GROUPED)):
                ids = piece.column("doc_id").to_numpy()
                norms = 10 + 90 * piece.column("n").to_numpy() * n_docs // n_terms
                doc = np.repeat(np.arange(len(ids)), piece.column("terms").value_lengths().to_numpy())
                term, count = (piece.column(c).flatten().to_numpy() for c in ("terms", "counts"))
                order = np.argsort(term, kind="stable")
                doc, count = doc[order], count[order]
                starts = np.searchsorted(term[order], np.arange(len(weights) + 1))
                for found, terms in zip(best, wanted, strict=True):
                    terms = terms[starts[terms] < starts[terms + 1]]
                    lengths = starts[terms + 1] - starts[terms]
                    row = np.repeat(np.arange(len(terms)), lengths)
                    at = np.arange(len(row)) + np.repeat(starts[terms] - np.cumsum(lengths) + lengths, lengths)
                    holders, column = np.unique(doc[at], return_inverse=True)
                    if len(holders):
                        counts = np.zeros((len(terms), len(holders)), np.int64)
                        counts[row, column] = count[at]
                        _score_by_masks(counts, norms[holders], ids[holders], weights[terms], found)
        for (item, _), found in zip(items, best, strict=True):
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(found.ids), pa.int64()), pa.array(found.ids), pa.array(found.scores)],
                                             ["item_id", "doc_id", "score"])

    return index.mapInArrow(run, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, terms_at_most: int = 100_000) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) that match each item (``item_id``, ``text``) best.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores go to the
    smaller ``doc_id``. Rare terms weigh more, and repeats of a term count less and less, the
    more so in long documents. All arithmetic but the terms' weights is in whole numbers.

    Items go to the executors in packs of about ``terms_at_most`` terms, each pack with a pass
    over the documents, so any number of items can be searched. Null or empty texts have no
    terms: such documents are never found and don't count, such items have no rows. Each of
    several rows with the same ``doc_id`` is a document of its own; a null id ranks last in ties.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(_LAST_ID)).alias("doc_id"), "text")
    packs = materialized(running_totals(term_lists(items), [F.col("item_id")], F.size("terms"))
                         .select("item_id", "terms", F.floor(F.col("before") / terms_at_most).alias("pack")), "item-terms")
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    last = packs.agg(F.max("pack")).first()[0]
    for pack in range(0 if last is None else last + 1):
        rows = packs.where(F.col("pack") == pack).collect()
        vocabulary = sorted({t for r in rows for t in r["terms"]})
        numbers = {t: i for i, t in enumerate(vocabulary)}
        # documents of like length together: the bounds of their masks are then close
        index = materialized(_term_counts(docs, vocabulary).sortWithinPartitions("n"), "term-counts")
        n_docs, n_terms = index.agg(F.count("*"), F.sum("n")).first()
        if not n_docs:
            break
        holders = dict(index.select(F.explode("terms").alias("t")).groupBy("t").count().toPandas().itertuples(index=False))
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(i, 0) + 1)))
                            for i in range(len(vocabulary))], np.int64)
        wanted = [(r["item_id"], [numbers[t] for t in r["terms"]]) for r in rows]
        found = found.union(_search(index, wanted, weights, n_docs, n_terms, k))
    ranked = top_n_per_group(found, ["item_id"], [F.desc("score"), F.col("doc_id")], k, "rank")
    return ranked.select("item_id", F.col("rank").cast("int").alias("rank"), F.nullif("doc_id", F.lit(_LAST_ID)).alias("doc_id"), "score")


#: The same ranking of ``documents`` for ``benchmark`` items as one SQL statement.
RANKED_DOCUMENTS_SQL = rf"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, '{UPPER}', '{LOWER}'), '{TERM}')) AS term FROM documents),
wanted AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, '{UPPER}', '{LOWER}'), '{TERM}')) AS term FROM benchmark),
sizes AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS terms FROM sizes),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY doc_id, term),
weights AS (
  SELECT term, CAST(floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * count(*) + 1))) AS BIGINT) AS w
  FROM counts, totals GROUP BY term, docs),
scores AS (
  SELECT item_id, doc_id,
         CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // terms)))) AS BIGINT) AS score
  FROM wanted JOIN counts USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), totals
  GROUP BY item_id, doc_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank FROM scores WHERE score > 0)
SELECT item_id, CAST(rank AS INTEGER) AS rank, doc_id, score FROM ranked WHERE rank <= 10
"""
