"""Byte-level BPE encoding and decoding of whole texts of any length.

Long texts are cut into overlapping chunks that are pre-tokenised in parallel. Where
the pre-token boundaries of two neighbours agree inside their overlap, the chunks are
stitched; the pieces between the stitches are then encoded in parallel, and their ids
joined. The result is that of encoding the text as a whole.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: How the vocabulary's authors split text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CHUNK, OVERLAP = 32_768, 2_048


@lru_cache(maxsize=4)
def _encoding(rank_file: bytes, pattern: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    words = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        words[rank] = token
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}), words


def read_ranks(path: str) -> bytes:
    """The lines ``base64(token) rank`` of a vocabulary file, read where the job is started."""
    with open(path, "rb") as file:
        return file.read()


class Codec:
    """Encodes and decodes string columns with one vocabulary.

    The rank file is sent to the executors once; a vocabulary has about a megabyte.
    """

    def __init__(self, spark: SparkSession, ranks: bytes, pattern: str = SPLIT_PATTERN,
                 chunk: int = CHUNK, overlap: int = OVERLAP) -> None:
        if not 0 < overlap < chunk:
            raise ValueError("the overlap must be shorter than a chunk")
        self.ranks, self.pattern, self.chunk, self.overlap = spark.sparkContext.broadcast(ranks), pattern, chunk, overlap

    def encode(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Replace the column ``text`` by ``ids``, the token ids of the whole text.

        Null and empty texts give an empty array. An existing column ``ids`` is replaced.
        """
        docs = docs.drop("ids") if text != "ids" else docs
        length = F.coalesce(F.char_length(text), F.lit(0))
        short = self._ids(docs.where(length <= self.chunk), text)
        return short.unionByName(self._encode_long(docs.where(length > self.chunk), text))

    def decode(self, tokens: DataFrame, ids: str = "ids", out: str = "decoded") -> DataFrame:
        """Add ``out``, the concatenated bytes of the tokens; null ids give no bytes.

        The bytes of a part of a text need not be valid UTF-8, so this is a binary column.
        """
        ranks, pattern = self.ranks, self.pattern
        tokens = tokens.drop(out)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words = _encoding(ranks.value, pattern)[1]
            for batch in batches:
                decoded = [b"".join(map(words.__getitem__, row.as_py() or ())) for row in batch.column(ids)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                                 [*batch.schema.names, out])

        return tokens.mapInArrow(run, tokens.withColumn(out, F.lit(b"").cast("binary")).schema)

    def _ids(self, docs: DataFrame, text: str) -> DataFrame:
        ranks, pattern = self.ranks, self.pattern
        rest = [c for c in docs.columns if c != text]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encode = _encoding(ranks.value, pattern)[0].encode_ordinary
            for batch in batches:
                for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                    ids = [encode(t.as_py() or "") for t in part.column(text)]
                    yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), pa.array(ids, pa.list_(pa.int32()))],
                                                     [*rest, "ids"])

        return docs.mapInArrow(run, docs.drop(text).withColumn("ids", F.lit(None).cast("array<int>")).schema)

    def _encode_long(self, docs: DataFrame, text: str) -> DataFrame:
        step, overlap, pattern = self.chunk, self.overlap, self.pattern
        rest = [c for c in docs.columns if c != text]
        docs = docs.withColumn("_row", F.monotonically_increasing_id())  # before the explode, so all chunks share it
        last = F.floor((F.char_length(text) - 1) / step)
        chunks = (docs.select(F.struct(F.col("_row").alias("row"), *rest).alias("doc"), text,
                              F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("n"))
                  .select("doc", "n", F.substring(text, (F.col("n") * step + 1).cast("int"), F.lit(step + overlap)).alias("chunk"))
                  .repartition(F.col("doc.row"), F.col("n")))

        def boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            split = regex.compile(pattern)
            for batch in batches:
                heads, tails = [], []
                for value in batch.column("chunk"):
                    chunk = value.as_py()
                    # after a character that isn't white space, what follows can't change a pre-token
                    ends = [m.end() for m in split.finditer(chunk) if not chunk[m.end() - 1].isspace()]
                    heads.append([e for e in ends if e < overlap])
                    tails.append([e - step for e in ends if step < e < len(chunk)])
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(heads, pa.list_(pa.int32())), pa.array(tails, pa.list_(pa.int32()))],
                    [*batch.schema.names, "heads", "tails"])

        schema = chunks.withColumns({c: F.lit(None).cast("array<int>") for c in ("heads", "tails")}).schema
        order = Window.partitionBy("doc.row").orderBy("n")
        # a chunk starts at the first boundary that its predecessor has too; without one it continues the piece before
        stitched = (chunks.mapInArrow(boundaries, schema)
                    .withColumn("start", F.array_min(F.array_intersect("heads", F.lag("tails").over(order))))
                    .withColumn("piece", F.count(F.when(F.col("start").isNotNull() | (F.col("n") == 0), 1)).over(order))
                    .withColumn("begin", F.coalesce("start", F.lit(0)))
                    .withColumn("end", F.coalesce(F.lead("begin").over(order) + step, F.lit(step + overlap)))
                    .select("doc", "piece", "n", F.expr("substring(chunk, begin + 1, end - begin)").alias("chunk")))
        pieces = (stitched.groupBy("doc", "piece").agg(F.sort_array(F.collect_list(F.struct("n", "chunk"))).alias("parts"))
                  .select("doc", "piece", F.array_join("parts.chunk", "").alias("chunk")))
        return (self._ids(pieces, "chunk").groupBy("doc")
                .agg(F.sort_array(F.collect_list(F.struct("piece", "ids"))).alias("parts"))
                .select(*[F.col("doc")[c].alias(c) for c in rest], F.flatten("parts.ids").alias("ids")))
