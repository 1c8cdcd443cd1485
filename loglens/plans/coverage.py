"""How well the content covers what people search for."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.partitioning import materialized
from loglens.plans.records import search_records
from loglens.sources.tables import read_table

#: Keywords that one automaton holds, about; more are looked up in several passes over the lines.
KEYWORDS_AT_ONCE = 200_000


def mentions(lines: DataFrame, keywords: list[str]) -> DataFrame:
    """For each ``path`` of ``lines`` and each keyword in them, the number of ``lines`` that hold it.

    All keywords are looked for in one go over a line, by an automaton that each task builds
    once. A keyword counts anywhere in a line, inside longer words too, once for each line.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ahocorasick.Automaton()
        for number, keyword in enumerate(keywords):
            finder.add_word(keyword, number)
        finder.make_automaton()
        for batch in batches:
            found: Counter[tuple[str, int]] = Counter()
            for path, line in zip(batch.column("path").to_pylist(), batch.column("line").to_pylist(), strict=True):
                found.update((path, number) for number in {number for _, number in finder.iter(line or "")})
            yield pa.RecordBatch.from_pydict({
                "path": pa.array([path for path, _ in found], pa.string()),
                "keyword": pa.array([keywords[number] for _, number in found], pa.string()),
                "lines": pa.array(found.values(), pa.int64())})

    return lines.select("path", "line").mapInArrow(run, "path string, keyword string, lines long")


def keyword_coverage(searches: DataFrame, lines: DataFrame, at_once: int = KEYWORDS_AT_ONCE) -> DataFrame:
    """Per searched keyword: its searches, and the ``lines`` and ``files`` that mention it."""
    counted = materialized(searches.groupBy("keyword").agg(F.count("*").alias("searches")), "searched-keywords")
    passes = -(-counted.count() // at_once)
    found = lines.sparkSession.createDataFrame([], "path string, keyword string, lines long")
    for i in range(passes):
        part = counted.where(F.pmod(F.xxhash64("keyword"), F.lit(passes)) == i)
        found = found.unionByName(mentions(lines, [r["keyword"] for r in part.select("keyword").collect()]))
    by_file = found.groupBy("keyword", "path").agg(F.sum("lines").alias("lines"))
    by_keyword = by_file.groupBy("keyword").agg(F.sum("lines").alias("lines"), F.count("*").alias("files"))
    return counted.join(by_keyword, "keyword", "left").fillna(0, ["lines", "files"]).select("keyword", "searches", "lines", "files")


def keyword_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of every keyword of the search log by the text files."""
    return keyword_coverage(search_records(spark, data_dir), read_table(spark, data_dir, "text_lines"))


KEYWORD_COVERAGE_SQL = """
WITH fields AS (SELECT string_split(line, chr(9)) AS p FROM search_log),
keywords AS (
  SELECT p[3] AS keyword, count(*) AS searches FROM fields
  WHERE len(p) = 6 AND regexp_full_match(p[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(p[1] AS DATE) IS NOT NULL
    AND p[2] <> '' AND p[3] <> ''
  GROUP BY ALL)
SELECT keyword, any_value(searches) AS searches, count(path) AS lines, count(DISTINCT path) AS files
FROM keywords LEFT JOIN text_lines ON contains(line, keyword) GROUP BY keyword
"""
