"""Importance of pages by how readers move between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.operators.partitioning import materialized, observed
from loglens.plans.news import VIEW
from loglens.sources.tables import read_table


def page_moves(access: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All viewed pages, and for each page the ``share`` of moves that go to each other one.

    A move is a view followed by a view of another page by the same user on the same day.
    """
    views = materialized(access.where((F.col("action") == VIEW) & F.col("userid").isNotNull()).select(
        "access_date", "userid", "access_time", "pageid").distinct(), "page-views")
    day = Window.partitionBy("userid", "access_date").orderBy("access_time", "pageid")
    moves = (views.select(F.col("pageid").alias("source"), F.lead("pageid").over(day).alias("pageid")).where("source <> pageid")
             .groupBy("source", "pageid").agg(F.count("*").alias("moves")))
    shares = moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("source"))).drop("moves")
    return views.select("pageid").distinct(), shares


def page_importance(pages: DataFrame, moves: DataFrame, follow: float = 0.85, tolerance: float = 1e-11, rounds: int = 300) -> DataFrame:
    """Score of every page: the chance to find a reader there who follows moves for ever.

    At each step the reader follows a move with probability ``follow``; otherwise, and from
    pages that lead nowhere, they start anew on any page. Each round is one job over the
    moves, and what it writes is all that the next one reads. It ends when no further round
    can change the scores by more than ``tolerance`` in all.
    """
    pages, moves = materialized(pages, "pages"), materialized(moves, "page-moves")
    n = pages.count()
    scores = pages.withColumn("score", F.lit(1 / max(n, 1)))
    for _ in range(rounds if n else 0):
        arrived = (moves.join(scores.withColumnRenamed("pageid", "source"), "source").groupBy("pageid")
                   .agg((follow * F.sum(F.col("score") * F.col("share"))).alias("arrived")))
        step = scores.join(arrived, "pageid", "left").fillna(0.0, ["arrived"])
        step, seen = observed(step, "readers", followed=F.sum("arrived"))
        step = materialized(step, "page-scores")
        anew = (1 - seen.get["followed"]) / n  # whoever didn't follow a move starts anew
        change = step.agg(F.sum(F.abs(F.col("arrived") + anew - F.col("score")))).first()[0]
        scores = step.select("pageid", (F.col("arrived") + anew).alias("score"))
        if change * follow / (1 - follow) <= tolerance:
            break
    return scores


def page_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of the pages in the access log."""
    return page_importance(*page_moves(read_table(spark, data_dir, "news_access")))
