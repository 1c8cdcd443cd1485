"""Quality filter: perplexity under an interpolated modified Kneser-Ney model of text bytes.

The model counts n-grams of the UTF-8 bytes of trusted texts, one model for each language.
Bytes keep every script apart without a table of characters: five of them are five Latin
letters, or a Chinese character and most of the one before it. All
counts, discounts and probabilities are tables keyed by language and n-gram, built up
order by order through joins. A text is kept if its perplexity is no higher than a
quantile of the perplexities of trusted texts in its language that were not counted.

An n-gram is a long: 9 bits for each byte plus one, the last one lowest; 0 stands before
the start of the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.partitioning import compact_writes, materialized
from loglens.session import scratch_dir

ORDER, BITS = 5, 9
#: Bytes of text, about, that are scored together; a task holds a few times as many while it packs them.
BLOCK_BYTES = 8_000_000
#: Blocks are scored in so many turns, so only a part of the texts is in shuffles at any time.
TURNS = 5
#: Log probability of a byte of which nothing is known.
_UNKNOWN = -math.log(256)
_ANY = "language"


def _symbols(text: bytes | None) -> np.ndarray:
    """The text's bytes as numbers from 1, after ``ORDER - 1`` zeros for its start."""
    found = np.zeros(ORDER - 1 + len(text or b""), np.int64)
    found[ORDER - 1:] = np.frombuffer(text or b"", np.uint8)
    found[ORDER - 1:] += 1
    return found


def _grams(symbols: np.ndarray, order: int) -> np.ndarray:
    """The ``order``-gram that ends at each byte of the text."""
    ends = len(symbols) - ORDER + 1
    grams = np.zeros(ends, np.int64)
    for i in range(ORDER - order, ORDER):
        grams = (grams << BITS) | symbols[i:i + ends]
    return grams


def count_grams(texts: DataFrame) -> DataFrame:
    """``n`` of each (``language``, ``gram``) of the highest order over all ``text`` rows.

    Every task adds up its own texts first, in steps of a few million bytes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def added(parts: dict) -> Iterator[pa.RecordBatch]:
            for language, found in parts.items():
                grams, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(n)],
                                                 [_ANY, "gram", "n"])

        parts, held = {}, 0
        for batch in batches:
            for language, text in zip(batch.column(_ANY), batch.column("text"), strict=True):
                grams = _grams(_symbols(text.as_py()), ORDER)
                parts.setdefault(language.as_py(), []).append(grams)
                held += len(grams)
                if held > 8_000_000:
                    yield from added(parts)
                    parts, held = {}, 0
        yield from added(parts)

    counted = texts.select(_ANY, F.col("text").cast("binary")).mapInArrow(run, f"{_ANY} string, gram long, n long")
    return counted.groupBy(_ANY, "gram").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> DataFrame:
    """The three discounts of each language, from how many n-grams occur once to four times."""
    def ratio(a: Column, b: Column) -> Column:
        return F.coalesce(a / F.nullif(b, F.lit(0)), F.lit(0.0))

    n = {i: F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)}
    y = ratio(n[1], n[1] + 2 * n[2])
    return counts.groupBy(_ANY).agg(*[
        F.least(F.greatest(i - (i + 1) * y * ratio(n[i + 1], n[i]), F.lit(0.1)), F.lit(float(i) - 0.05)).alias(f"d{i}")
        for i in (1, 2, 3)])


def probabilities(counts: DataFrame) -> DataFrame:
    """Log probabilities of all seen n-grams and log weights of their contexts.

    Returns ``language``, ``level``, ``gram``, ``value``: level k holds the interpolated
    log probability of k-grams, level -k the weight that a k-byte context leaves to
    shorter ones. Below the highest order an n-gram counts once for each byte that
    precedes it somewhere.
    """
    by_order = {ORDER: materialized(counts, "gram-counts")}
    for k in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << (BITS * k)) - 1))
        by_order[k] = materialized(by_order[k + 1].groupBy(_ANY, shorter.alias("gram")).agg(F.count("*").alias("n")), "gram-counts")
    lower, levels = None, []
    for k in range(1, ORDER + 1):
        counted = (by_order[k].join(F.broadcast(_discounts(by_order[k])), _ANY)  # a row for each language
                   .withColumn("context", F.shiftright("gram", BITS))
                   .withColumn("off", F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))))
        contexts = counted.groupBy(_ANY, "context").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("left"))
        joined = counted.join(contexts, [_ANY, "context"])
        if lower is None:
            below = F.lit(1.0 / 256)
        else:
            joined = joined.withColumn("suffix", F.col("gram").bitwiseAND(F.lit((1 << (BITS * (k - 1))) - 1))).join(
                lower.select(_ANY, F.col("gram").alias("suffix"), F.col("p").alias("below")), [_ANY, "suffix"])
            below = F.col("below")
        lower = materialized(joined.select(_ANY, "gram", "context", "left", (
            (F.col("n") - F.col("off")) / F.col("total") + F.col("left") * below).alias("p")), "gram-probabilities")
        levels.append(lower.select(_ANY, F.lit(k).alias("level"), "gram", F.log("p").alias("value")))
        levels.append(lower.select(_ANY, F.lit(1 - k).alias("level"), F.col("context").alias("gram"), F.log("left").alias("value")).distinct())
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out


def _suffix(order: int) -> Column:
    """The last ``order`` bytes of ``gram``."""
    return F.col("gram").bitwiseAND(F.lit((1 << (BITS * order)) - 1))


def gram_scores(wanted: DataFrame, model: DataFrame) -> DataFrame:
    """Log probability ``value`` of each distinct ``language`` and ``gram`` of the highest order.

    An n-gram that the model lacks has the probability of its suffix times the weight
    that its context leaves. Every suffix is looked up once, so a key of these joins has
    no more rows than there are bytes that can stand before or after it.
    """
    def level(k: int, key: str, value: str) -> DataFrame:
        return model.where(F.col("level") == k).select(_ANY, F.col("gram").alias(key), F.col("value").alias(value))

    found = {}
    for k in range(ORDER, 0, -1):
        found[k] = materialized(wanted.join(level(k, "gram", "value"), [_ANY, "gram"], "left"), "gram-scores")
        wanted = found[k].where("value IS NULL").select(_ANY, _suffix(k - 1).alias("gram")).distinct()
    scores = wanted.withColumn("value", F.lit(_UNKNOWN))
    for k in range(1, ORDER + 1):
        below = scores.select(_ANY, F.col("gram").alias("suffix"), F.col("value").alias("below"))
        lacking = (found[k].where("value IS NULL")
                   .select(_ANY, "gram", F.shiftright("gram", BITS).alias("context"), _suffix(k - 1).alias("suffix"))
                   .join(level(1 - k, "context", "left"), [_ANY, "context"], "left").join(below, [_ANY, "suffix"]))
        scores = found[k].where("value IS NOT NULL").unionByName(
            lacking.select(_ANY, "gram", (F.coalesce("left", F.lit(0.0)) + F.col("below")).alias("value")))
    return materialized(scores, "gram-scores")


def _text_blocks(docs: DataFrame) -> DataFrame:
    """Pack the rows of ``docs`` into compressed blocks of one ``language``.

    Returns ``language``, ``block`` (a hash of the contents) and ``texts``, an Arrow stream
    of ``doc_id`` and ``text``. Every task packs what it reads, so nothing is shuffled.
    """
    def packed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held)
        languages = rows.column(_ANY)
        for language in languages.unique():
            own = rows.filter(pc.equal(languages, language) if language.is_valid else pc.is_null(languages)).drop_columns([_ANY])
            step = max(1, len(own) // (own.nbytes // BLOCK_BYTES + 1))
            for start in range(0, len(own), step):
                out = pa.BufferOutputStream()
                with pa.ipc.new_stream(out, own.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_table(own.slice(start, step))
                texts = out.getvalue().to_pybytes()
                block = int.from_bytes(xxhash.xxh3_64_digest(texts), signed=True)
                yield pa.RecordBatch.from_arrays([pa.array([language.as_py()], pa.string()), pa.array([block]), pa.array([texts])],
                                                 [_ANY, "block", "texts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= 4 * BLOCK_BYTES:
                yield from packed(held)
                held, size = [], 0
        if held:
            yield from packed(held)

    return docs.select("doc_id", _ANY, F.col("text").cast("binary")).mapInArrow(run, f"{_ANY} string, block long, texts binary")


def _unpacked(texts: pa.Scalar) -> pa.Table:
    with pa.ipc.open_stream(texts.as_buffer()) as stream:
        return stream.read_all()


def _block_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct n-grams of each block of texts."""
    for batch in batches:
        for language, block, texts in zip(*batch.columns, strict=True):
            grams, held = [np.empty(0, np.int64)], 0
            for text in _unpacked(texts).column("text"):
                grams.append(_grams(_symbols(text.as_py()), ORDER))
                held += len(grams[-1])
                if held > 2_000_000:
                    grams, held = [np.unique(np.concatenate(grams))], 0
            grams = np.unique(np.concatenate(grams))
            yield pa.RecordBatch.from_arrays([pa.repeat(language, len(grams)), pa.repeat(block, len(grams)), pa.array(grams)],
                                             [_ANY, "block", "gram"])


def _add_up(blocks: pa.Table, scores: pa.Table) -> pa.Table:
    """``n_chars`` and ``log_p`` of each text of a block, given the scores of its n-grams."""
    keys, values = scores.column("gram").to_numpy(), scores.column("value").to_numpy()
    order = np.argsort(keys)
    keys, values = np.append(keys[order], -1), np.append(values[order], _UNKNOWN)
    parts = []
    for language, texts in zip(blocks.column(_ANY), blocks.column("texts"), strict=True):
        rows, lengths, sums = _unpacked(texts), [], []
        for text in rows.column("text"):
            symbols = _symbols(text.as_py())
            grams = _grams(symbols, ORDER)
            at = np.searchsorted(keys[:-1], grams)
            # all bytes of a character but the first are from 0x80 to 0xBF
            lengths.append(len(grams) - int(np.count_nonzero((symbols > 0x80) & (symbols <= 0xC0))))
            sums.append(float(np.where(keys[at] == grams, values[at], _UNKNOWN).sum()))
        parts.append(pa.table([rows.column("doc_id"), pa.repeat(language, len(rows)), pa.array(lengths, pa.int64()),
                               pa.array(sums, pa.float64())], ["doc_id", _ANY, "n_chars", "log_p"]))
    return pa.concat_tables(parts)


def perplexities(docs: DataFrame, model: DataFrame) -> DataFrame:
    """``doc_id``, ``language``, ``n_chars`` and ``perplexity`` by character of every whole text.

    Texts are packed into blocks of one language where they are read. The distinct n-grams
    of each block are joined with the model, and the block's texts then meet only the
    scores they need, so no process holds more of the model than that. Null for texts
    without characters; a language without a model gets the worst value. Repeated rows and
    null ids are scored like all others.
    """
    with compact_writes(docs.sparkSession):
        model = materialized(model, "language-model")
        turn = F.pmod("block", F.lit(TURNS)).cast("int")
        packed, folder = _text_blocks(docs).withColumn("turn", turn), scratch_dir(docs.sparkSession, "text-blocks")
        packed.write.partitionBy("turn").parquet(folder)
        blocks = docs.sparkSession.read.schema(packed.schema).parquet(folder)
        modelled = F.broadcast(model.where("level = 0").select(_ANY).distinct())  # a row for each language
        grams = materialized(blocks.drop("turn").join(modelled, _ANY, "left_semi").mapInArrow(
            _block_grams, f"{_ANY} string, block long, gram long"), "block-grams")
        scores = gram_scores(grams.select(_ANY, "gram").distinct(), model)
        kind, parts = docs.schema["doc_id"].dataType.simpleString(), []
        for i in range(TURNS):
            known = grams.where(turn == i).join(scores, [_ANY, "gram"])
            parts.append(materialized(blocks.where(F.col("turn") == i).groupBy(_ANY, "block").cogroup(
                known.groupBy(_ANY, "block")).applyInArrow(
                _add_up, f"doc_id {kind}, {_ANY} string, n_chars long, log_p double"), "perplexities"))
        scored = reduce(DataFrame.unionByName, parts)
    return scored.select("doc_id", _ANY, "n_chars", F.when(
        F.col("n_chars") > 0, F.exp(-F.col("log_p") / F.col("n_chars"))).alias("perplexity"))


def quality_filter(docs: DataFrame, trusted: DataFrame, quantile: float = 0.95, tolerance: float = 1.2,
                   typical: int = 100) -> DataFrame:
    """Score every document and decide which ones read like trusted text.

    ``docs`` has ``doc_id``, ``language`` and ``text``; ``trusted`` the ``doc_id`` of texts
    to learn from. A fifth of those, by a hash of the id, is not counted and sets each
    language's ``threshold``: their ``quantile`` times ``tolerance``. Short texts vary by
    chance, so the decision adds ``typical`` characters of the language's median
    perplexity to each text. Texts without characters are not kept; those of a language
    without trusted text have nothing to fail against and are kept.
    """
    trusted = trusted.where("doc_id IS NOT NULL").select("doc_id").distinct()
    small = materialized(trusted, "trusted-ids")
    small = F.broadcast(small) if small.count() <= 4 * 1_000_000 else small
    held_back = F.xxhash64(F.lit("threshold"), "doc_id") % 5 == 0
    with compact_writes(docs.sparkSession):
        learned = docs.join(small, "doc_id", "left_semi").where(~held_back)
        scored = perplexities(docs, probabilities(count_grams(learned)))
    limits = (scored.join(small, "doc_id", "left_semi").where(held_back & F.col("perplexity").isNotNull())
              .groupBy(_ANY).agg(F.percentile_approx("perplexity", quantile).alias("q"), F.median(F.log("perplexity")).alias("middle")))
    limits = limits.select(F.col(_ANY).alias("l"), "middle", (F.col("q") * tolerance).alias("threshold"))
    judged = F.exp((F.log("perplexity") * F.col("n_chars") + F.col("middle") * typical) / (F.col("n_chars") + typical))
    return scored.join(F.broadcast(limits), F.expr(f"{_ANY} <=> l"), "left").select(  # a row for each language
        "doc_id", _ANY, "n_chars", "perplexity", "threshold",
        (F.col("perplexity").isNotNull() & F.coalesce(judged <= F.col("threshold"), F.lit(True))).alias("kept"))
