"""What reviews complain about."""

from __future__ import annotations

import unicodedata

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions.columns import MONEY, count_if, mean_of
from souk.plans.lake import Lake, layer
from souk.plans.star import review_rows

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def distinct_words(text: Column) -> Column:
    """The different words of a text, in lower case and composed form; Spark has no Unicode normalization."""

    def words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: list({unicodedata.normalize("NFC", w.lower()) for w in _WORD.findall(unicodedata.normalize("NFC", text))}))

    return F.pandas_udf(words, T.ArrayType(T.StringType()))(text)


@layer
def review_complaint_words(lake: Lake) -> DataFrame:
    """Every word of the review comments with how many reviews hold it, how many of these are bad, and how much more often than usual.

    Bad reviews have a score of 1 or 2. A review without title and message, or without a valid score, takes no part.
    """
    bad = F.col("review_score") <= 2
    reviews = review_rows(lake).where("review_score BETWEEN 1 AND 5 AND (review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL)")
    usual = reviews.agg((F.try_divide(count_if(bad), F.count("*"))).alias("usual"))
    words = reviews.select("review_score", F.explode(distinct_words(F.concat_ws("\n", "review_comment_title", "review_comment_message"))).alias("word"))
    counts = words.groupBy("word").agg(
        F.count("*").alias("review_count"), count_if(bad).alias("negative_count"),
        mean_of(F.sum("review_score").cast(T.DecimalType(38, 0)), F.count("*"), MONEY).alias("average_score"),
    )
    # one row
    return counts.crossJoin(F.broadcast(usual)).select(
        "word", "review_count", "negative_count", "average_score", F.try_divide(F.col("negative_count") / F.col("review_count"), F.col("usual")).alias("lift"))
