"""Review comment models: score prediction from text and topic modeling of complaints."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import HashingTF, Normalizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    length,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from cartloom.entities import (
    CATEGORY_COL,
    has_low_score,
    has_valid_score,
    get_order_categories,
)
from cartloom.functions.text import words
from cartloom.models.linear import clip
from cartloom.models.saved import SavedModel
from cartloom.operators.frames import empty, filter_not_null
from cartloom.operators.joins import skew_join
from cartloom.operators.ordered import top_n_per_group
from cartloom.schemas import DOUBLE, INT, LONG, TEXT, schema_of
from cartloom.session import checkpoint

NEUTRAL_SCORE = 3.0
# Feature hashing maps every word to a bucket, so no word is dropped regardless of vocabulary size.
NUM_WORD_FEATURES = 1 << 16
NUM_TOP_WORDS = 8

_TOPICS_SCHEMA = schema_of(
    product_category_name=TEXT,
    topic=INT,
    top_words=ArrayType(TEXT),
    comment_count=LONG,
    weight=DOUBLE,
)


def comments(reviews: DataFrame) -> DataFrame:
    """Return the distinct reviews that have a message and a creation date."""
    return filter_not_null(
        reviews, "review_comment_message", "review_creation_date"
    ).distinct()


def train_score_model(comments_df: DataFrame, path: str) -> None:
    """Regress review scores on hashed term frequencies, normalized so comment length does not bias the score."""
    train_df = checkpoint(
        _with_words(comments_df.filter(has_valid_score())).select(
            "review_score", "words"
        )
    )
    stages = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=NUM_WORD_FEATURES),
        Normalizer(inputCol="counts", outputCol="features", p=1.0),
        LinearRegression(labelCol="review_score", regParam=0.2, maxIter=25, tol=1e-4),
    ]
    with SavedModel.create(comments_df.sparkSession, path) as model:
        if not train_df.isEmpty():
            Pipeline(stages=stages).fit(train_df).save(model.path("estimator"))


def predict_scores(comments_df: DataFrame, path: str) -> DataFrame:
    """Return each comment's ``predicted_score``, or a neutral score if the saved model had no training data."""
    model = SavedModel.newest(comments_df.sparkSession, path)
    if model.has("estimator"):
        scored = PipelineModel.load(model.path("estimator")).transform(
            _with_words(comments_df)
        )
    else:
        scored = comments_df.withColumn("prediction", lit(NEUTRAL_SCORE))
    return scored.select(
        "review_id",
        "order_id",
        "review_score",
        clip(col("prediction"), 1.0, 5.0).alias("predicted_score"),
    )


def extract_complaint_topics(
    reviews: DataFrame,
    items: DataFrame,
    products: DataFrame,
    topics: int = 6,
    language: str = "portuguese",
) -> DataFrame:
    """Extract topics from low-scored comments with latent Dirichlet allocation and weight them per category.

    Returns one row per category and topic. ``comment_count`` is the number of complaints in the category,
    and ``weight`` is the topic's mean proportion across them, so a category's weights sum to 1.
    """
    stop_words = StopWordsRemover.loadDefaultStopWords(language)
    tokens = F.filter(
        words(col("review_comment_message")), lambda word: length(word) > 1
    )
    complaints = checkpoint(
        filter_not_null(reviews, "review_comment_message")
        .filter(has_low_score())
        .select("order_id", "review_id", "review_comment_message")
        .distinct()
        .select("order_id", array_except(tokens, lit(stop_words)).alias("words"))
        .filter(array_size("words") > 0)
    )
    if complaints.isEmpty():
        return empty(reviews.sparkSession, _TOPICS_SCHEMA)

    # Convert words to longs so that their HashingTF indices can be reproduced with Spark's ``hash`` function.
    terms = complaints.withColumn(
        "terms", transform("words", lambda word: xxhash64(word))
    )
    documents = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_WORD_FEATURES
    ).transform(terms)
    # Full passes with almost no learning rate decay amount to batch variational Bayes, which converges quickly.
    optimizer_params = {
        "maxIter": 20,
        "subsamplingRate": 1.0,
        "learningOffset": 1.0,
        "learningDecay": 0.01,
    }
    priors = {
        "docConcentration": [0.3],
        "optimizeDocConcentration": False,
        "topicConcentration": 0.05,
    }
    model = LDA(k=topics, seed=1, **priors, **optimizer_params).fit(documents)
    top_words = _get_top_words(model, complaints)

    order_topics = (
        model.transform(documents)
        .select(
            "order_id",
            posexplode(vector_to_array("topicDistribution")).alias("topic", "share"),
        )
        .groupBy("order_id", "topic")
        .agg(F.sum("share").alias("share"), count("*").alias("comments"))
    )
    return (
        skew_join(get_order_categories(items, products), order_topics, "order_id")
        .groupBy(CATEGORY_COL, "topic")
        .agg(
            F.sum("comments").alias("comment_count"),
            (F.sum("share") / F.sum("comments")).alias("weight"),
        )
        .withColumn("top_words", lit(top_words)[col("topic")])
        .select(*_TOPICS_SCHEMA.fieldNames())
    )


def _get_top_words(model: LDAModel, complaints: DataFrame) -> list[list[str]]:
    """Return each topic's most probable words. On a hash collision, split the weight by word frequency."""
    word_counts = (
        complaints.select(explode("words").alias("word")).groupBy("word").count()
    )
    shares = word_counts.withColumn(
        "feature", pmod(F.hash(xxhash64("word")), NUM_WORD_FEATURES)
    ).withColumn(
        "share", col("count") / F.sum("count").over(Window.partitionBy("feature"))
    )
    topics_matrix = complaints.sparkSession.createDataFrame(
        enumerate(model.topicsMatrix().toArray().tolist()),
        "feature int, weights array<double>",
        verifySchema=False,
    )
    weights = topics_matrix.select(
        "feature", posexplode("weights").alias("topic", "weight")
    )
    order_by = [(col("weight") * col("share")).desc(), "word"]
    top_words = top_n_per_group(
        shares.join(weights, "feature"), ["topic"], order_by, NUM_TOP_WORDS
    )
    word_lists = top_words.groupBy("topic").agg(
        sort_array(collect_list(struct("position", "word")))["word"]
    )
    return [topic_words for _, topic_words in sorted(word_lists.collect())]


def _with_words(comments_df: DataFrame) -> DataFrame:
    return comments_df.withColumn(
        "words", words(concat_ws(" ", "review_comment_title", "review_comment_message"))
    )
