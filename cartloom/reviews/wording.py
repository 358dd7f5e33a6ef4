"""Association between words in review comments and low scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    try_divide,
)

from cartloom.entities import has_low_score, has_valid_score
from cartloom.functions.text import words
from cartloom.operators.frames import filter_not_null


def complaint_words(reviews: DataFrame, min_comments: int = 5) -> DataFrame:
    """Compute the mean score and low-score count for each word in at least ``min_comments`` distinct comments.

    ``low_lift`` is the low-score rate of comments containing the word divided by the rate across all comments.
    """
    comments = (
        filter_not_null(reviews, "review_comment_message")
        .filter(has_valid_score())
        .select("review_id", "order_id", "review_score", "review_comment_message")
        .distinct()
    )
    baseline_low_rate = comments.agg(avg(has_low_score().cast("int"))).scalar()
    word = explode(array_distinct("words"))
    return (
        comments.withColumn("words", words(col("review_comment_message")))
        .select("review_score", word.alias("word"))
        .groupBy("word")
        .agg(
            count("*").alias("comment_count"),
            count_if(has_low_score()).alias("low_count"),
            avg("review_score").alias("avg_score"),
        )
        .filter(col("comment_count") >= min_comments)
        .withColumn(
            "low_lift",
            try_divide(col("low_count") / col("comment_count"), baseline_low_rate),
        )
    )
