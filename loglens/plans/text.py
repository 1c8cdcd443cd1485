"""Text statistics over ``text_lines``: word counts, line frequencies, lengths.

Tokens follow a plain split on the space character (see
:func:`loglens.functions.text.space_tokens`): case, punctuation, tabs and any
Unicode stay inside tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.text import code_points, space_tokens
from loglens.session import scratch_dir
from loglens.sources.files import text_scan, text_sink
from loglens.sources.tables import read_table


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of every distinct token; counts are combined map-side."""
    words = lines.select(F.explode(space_tokens(line_col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token over all text lines."""
    return word_count(read_table(spark, data_dir, "text_lines"))


def sorted_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts, most frequent first, then by word."""
    return word_count_job(spark, data_dir).orderBy(F.col("n").desc(), F.col("word"))


def line_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each distinct line text occurs (the empty line is a value too)."""
    lines = read_table(spark, data_dir, "text_lines")
    return lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"))


def total_characters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total code points over all lines, without line ends; 0 for no characters."""
    lines = read_table(spark, data_dir, "text_lines")
    return lines.agg(F.coalesce(F.sum(code_points("line")), F.lit(0)).cast("bigint").alias("n"))


def line_lengths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length in code points of every line."""
    lines = read_table(spark, data_dir, "text_lines")
    return lines.select("path", "line_no", code_points("line").alias("n_chars"))


def take_first_lines_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """A handful of lines for a quick look; which ones is not promised."""
    return read_table(spark, data_dir, "text_lines").limit(n)


def export_word_counts_text_job(spark: SparkSession, data_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Write ``word<TAB>count`` text lines, one per word, and read them back."""
    counts = word_count_job(spark, data_dir)
    target = out_dir or scratch_dir(spark, "word-counts-text")
    text_sink(counts, F.concat(F.col("word"), F.lit("\t"), F.col("n").cast("string")), target)
    return text_scan(spark, target).select(F.col("value").alias("line"))


# ---------------------------------------------------------------- result SQL (DuckDB)
TOKENS_SQL = """
WITH tokens AS (
  SELECT unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM text_lines)
"""

WORD_COUNT_SQL = TOKENS_SQL + """
SELECT word, count(*)::BIGINT AS n FROM tokens GROUP BY word
"""

SORTED_WORD_COUNT_SQL = WORD_COUNT_SQL + " ORDER BY n DESC, word"

EXPORT_WORD_COUNTS_TEXT_SQL = TOKENS_SQL + """
SELECT word || chr(9) || count(*)::BIGINT AS line FROM tokens GROUP BY word
"""

LINE_FREQUENCY_SQL = """
SELECT line, count(*)::BIGINT AS n FROM text_lines GROUP BY line
"""

TOTAL_CHARACTERS_SQL = """
SELECT coalesce(sum(length(line)), 0)::BIGINT AS n FROM text_lines
"""

LINE_LENGTHS_SQL = """
SELECT path, line_no, length(line)::INTEGER AS n_chars FROM text_lines
"""
