"""Learning from the free text of feedback: whether it is negative, and what it is about."""

from datetime import date

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, HashingTF, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from deskgauge.analytics.feedback import final_responses, scored
from deskgauge.functions.days import week_start
from deskgauge.functions.parsing import is_not_blank
from deskgauge.functions.rules import is_negative
from deskgauge.functions.text import tokenize_casefolded, terms, with_bigrams
from deskgauge.models import training
from deskgauge.operators.cleaning import filter_dated_records
from deskgauge.operators.joins import lookup
from deskgauge.scratch import materialize

STOP_WORD_LANGUAGES = ("english", "french")
TERM_BUCKETS = 2**16
TERMS_PER_TOPIC = 6
# The topic of comments that have no recurring term.
NO_TOPIC = -1


def score_comments(
    sentiments: DataFrame, store: training.ModelStore, split: date
) -> DataFrame:
    """Learn from the scored comments before ``split``, and rate all the others."""
    comments = materialize(
        filter_dated_records(
            final_responses(sentiments, "record_date", "score_sentiment", "comment")
        )
        .filter(is_not_blank(col("comment")))
        .withColumn("words", tokenize_casefolded("comment"))
        .select(
            "sentiment_id",
            "score_sentiment",
            with_bigrams(col("words")).alias("phrases"),
            is_negative().alias("outcome"),
            ((col("record_date") < split) & is_negative().isNotNull()).alias(
                "is_example"
            ),
        )
    )
    encoder = HashingTF(
        inputCol="phrases", outputCol="features", numFeatures=2**16, binary=True
    )
    store.save(
        training.fit_classifier(comments.filter("is_example"), encoder, penalty=0.001)
    )

    predicted = training.predict(store.load(), comments.filter(~col("is_example")))
    store.report(**training.evaluate_classifier(predicted))
    return predicted.select("sentiment_id", "score_sentiment", "probability")


def weekly_topics(
    sentiments: DataFrame, store: training.ModelStore, topics: int = 8
) -> DataFrame:
    """Group negative comments into themes, and give each theme's share of every week.

    Comments are too short to mix themes, so each gets one, by k-means on the direction of its term
    vector. A term weighs more the more typical it is of negative comments, which keeps greetings
    and ticket numbers from forming themes. Undated comments fall into a null week.
    """
    comments = materialize(
        scored(final_responses(sentiments, "record_date", "score_sentiment", "comment"))
        .filter(is_not_blank(col("comment")))
        .select(
            "sentiment_id",
            week_start("record_date").alias("week_start"),
            array_distinct(terms("comment")).alias("words"),
            is_negative().alias("negative"),
        )
    )
    assigned = _assign_topics(
        comments.filter("negative"), _term_weights(comments), store, topics
    )
    per_week = F.sum("comments").over(Window.partitionBy("week_start"))
    return (
        assigned.groupBy("topic", "top_terms", "week_start")
        .agg(count("*").alias("comments"))
        .withColumn("week_share", col("comments") / per_week)
    )


def _assign_topics(
    complaints: DataFrame, weights: DataFrame, store: training.ModelStore, topics: int
) -> DataFrame:
    """Fit and store the themes, and add each complaint's ``topic`` with its ``top_terms``."""
    uses = complaints.select(
        "sentiment_id", "week_start", explode_outer("words").alias("term")
    )
    used = lookup(uses, weights, ["term"], "left")
    weighted = when(col("weight").isNotNull(), struct("term", "weight"))
    described = materialize(
        used.groupBy("sentiment_id", "week_start")
        .agg(collect_list(weighted).alias("terms"))
        .withColumn("codes", transform("terms", lambda one: F.hash(one["term"])))
    )
    with_terms, without = (
        described.filter(f"size(terms) {test} 0") for test in (">", "=")
    )
    unthemed = without.select("week_start", lit(NO_TOPIC).alias("topic"))
    if with_terms.isEmpty():
        return unthemed.withColumn("top_terms", lit(None).cast("string"))

    encoders = [
        HashingTF(
            inputCol="codes", outputCol="counts", numFeatures=TERM_BUCKETS, binary=True
        ),
        ElementwiseProduct(
            scalingVec=_bucket_weights(weights), inputCol="counts", outputCol="features"
        ),
    ]
    kmeans = KMeans(k=topics, distanceMeasure="cosine", predictionCol="topic")
    model = training.fit_clusters(with_terms, "sentiment_id", encoders, kmeans)
    store.save(model)
    themed = materialize(
        model.transform(with_terms).select("week_start", "topic", "terms")
    )
    return (
        themed.drop("terms")
        .union(unthemed)
        .join(_top_terms_by_topic(themed), "topic", "left")
    )


def _term_weights(comments: DataFrame) -> DataFrame:
    """Every recurring ``term`` of negative comments, with the negative share of its uses."""
    stop_words = {
        word
        for language in STOP_WORD_LANGUAGES
        for word in StopWordsRemover.loadDefaultStopWords(language)
    }
    negative = count_if("negative")
    return materialize(
        comments.select("negative", explode("words").alias("term"))
        .groupBy("term")
        .agg(negative.alias("uses"), (negative / count("*")).alias("weight"))
        .filter((col("uses") > 1) & ~col("term").isin(*stop_words))
    )


def _bucket_weights(weights: DataFrame) -> np.ndarray:
    """Per bucket, the weight of its commonest term. ``HashingTF`` hashes an integer as SQL does."""
    bucket = pmod(F.hash(F.hash("term")), TERM_BUCKETS)
    scale = np.zeros(TERM_BUCKETS)
    for at, weight in (
        weights.groupBy(bucket).agg(expr("max_by(weight, (uses, term))")).collect()
    ):
        scale[at] = weight
    return scale


def _top_terms_by_topic(themed: DataFrame) -> DataFrame:
    """Each topic's ``top_terms``: those with the most weight among its comments."""
    heaviest_first = Window.partitionBy("topic").orderBy(desc("total"), "term")
    leading = sort_array(collect_list(struct("place", "term")))["term"]
    return (
        themed.select("topic", inline("terms"))
        .groupBy("topic", "term")
        .agg((count("*") * F.max("weight")).alias("total"))
        .withColumn("place", row_number().over(heaviest_first))
        .filter(col("place") <= TERMS_PER_TOPIC)
        .groupBy("topic")
        .agg(array_join(leading, ", ").alias("top_terms"))
    )
