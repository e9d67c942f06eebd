"""Text classifiers for review moderation and support ticket routing."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    get,
    lit,
    log,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tidewell.analytics.reviews import has_status, is_decided
from tidewell.functions.columns import is_true
from tidewell.functions.text import lowercase_non_empty, words
from tidewell.functions.times import timestamp
from tidewell.operators.frames import from_rows
from tidewell.operators.lookups import lookup_join
from tidewell.operators.ordered import sum_before, with_running
from tidewell.operators.versions import get_latest_versions
from tidewell.storage.scratch import materialize, materialize_with_metrics, release

ISSUE_TYPES = ("technical", "billing", "general")


def score_reviews(reviews: DataFrame, split: datetime, model_path: str) -> DataFrame:
    """Train on moderated reviews submitted before `split` and score the rest for rejection `risk`.

    Features are the review's words, rating and flags. `rejected` is the actual decision, if any.
    """
    flags = lowercase_non_empty(coalesce("flags", array()))
    tokens = concat(
        words("review_text"),
        transform(flags, lambda flag: concat(lit("flag:"), flag)),
        array_compact(array(concat(lit("rating:"), "rating"))),
    )
    is_training = is_true(is_decided() & (col("submitted_at") < timestamp(split)))
    examples = materialize(
        get_latest_versions(reviews, "review_id").select(
            "review_id",
            array_distinct(tokens).alias("tokens"),
            when(is_decided(), has_status("rejected")).alias("rejected"),
            is_training.alias("is_training"),
        )
    )
    label = col("rejected").cast("bigint")
    train(
        examples.filter("is_training").select("tokens", label.alias("label")),
        2,
        model_path,
    )
    scored = predict(examples.filter(~col("is_training")), "review_id", model_path)
    return scored.select("review_id", "rejected", col("probabilities")[1].alias("risk"))


def route_tickets(
    tickets: DataFrame,
    split: datetime,
    model_path: str,
    classes: Sequence[str] = ISSUE_TYPES,
) -> DataFrame:
    """Train on tickets created before `split` and predict the issue type of later tickets.

    Features come from the first message only, since no others are available at routing time.
    """
    class_names = lit(list(classes))
    tokens = array_distinct(words(get("messages", 0)))
    examples = materialize(
        get_latest_versions(tickets, "ticket_id", tokens=tokens)
        .select("ticket_id", "issue_type", "created_at", "tokens")
        .withColumn("label", array_position(class_names, col("issue_type")) - 1)
    )
    is_training = col("created_at") < timestamp(split)
    train_examples = examples.filter(is_training & (col("label") >= 0))
    train(train_examples.select("tokens", "label"), len(classes), model_path)
    return predict(examples.filter(~is_training), "ticket_id", model_path).select(
        "ticket_id",
        "issue_type",
        get(class_names, col("prediction").cast("int")).alias("predicted_type"),
        array_max("probabilities").alias("confidence"),
    )


def train(examples: DataFrame, num_classes: int, path: str) -> None:
    """Fit a naive Bayes model on `tokens` and `label` and save it to `path`.

    The model is a table with one row per token and no vocabulary size limit. Token counts use
    Laplace smoothing, and each class gets a pseudocount of two so that classes missing from the
    training data are retained.
    """
    columns = [f"class_{label}" for label in range(num_classes)]
    class_counts = [
        count_if(col("label") == i).alias(name) for i, name in enumerate(columns)
    ]
    tokens = examples.select(explode("tokens").alias("token"), "label")
    counts, totals = materialize_with_metrics(
        tokens.groupBy("token").agg(*class_counts),
        **{name: F.sum(col(name) + 1) for name in columns},
    )
    # Decimal sums are exact, so identical texts get identical scores.
    weights = [
        log((col(name) + 1) / totals[name]).cast("decimal(15, 12)") for name in columns
    ]
    counts.select("token", array(weights).alias("weights")).write.parquet(
        f"{path}/tokens"
    )
    release(counts)
    priors = [math.log(count + 2) for count in examples.agg(*class_counts).first()]
    priors_df = from_rows(examples.sparkSession, [[priors]], "priors ARRAY<DOUBLE>")
    priors_df.write.parquet(f"{path}/priors")


def predict(df: DataFrame, key: str, path: str) -> DataFrame:
    """Score `tokens` with the saved model, adding `prediction` and class `probabilities`."""
    spark = df.sparkSession
    priors = spark.read.parquet(f"{path}/priors").first().priors
    tokens = df.select(key, explode("tokens").alias("token"))
    weight_sums = array([F.sum(col("weights")[label]) for label in range(len(priors))])
    token_weights = lookup_join(tokens, spark.read.parquet(f"{path}/tokens"), ["token"])
    scores = [
        zeroifnull(col("sums")[label]) + prior for label, prior in enumerate(priors)
    ]
    exp_scores = [
        exp(col("scores")[label] - array_max("scores")) for label in range(len(priors))
    ]
    return (
        df.join(token_weights.groupBy(key).agg(weight_sums.alias("sums")), key, "left")
        .withColumn("scores", array(scores))
        .select(
            *df.columns,
            (array_position("scores", array_max("scores")) - 1).alias("prediction"),
            array([score / sum(exp_scores) for score in exp_scores]).alias(
                "probabilities"
            ),
        )
    )


def area_under_roc(scored: DataFrame) -> float | None:
    """Compute ROC AUC, the probability that a rejected review scores higher than an approved one.

    Ties count as 0.5.
    """
    counts_by_risk = scored.groupBy("risk").agg(
        count_if("rejected").alias("bad"), count_if(~col("rejected")).alias("good")
    )
    concordant_pairs = F.sum(col("bad") * (col("good_below") + col("good") / 2))
    total_pairs = F.sum("bad").cast("double") * F.sum("good")
    ranked = with_running(counts_by_risk, [], ["risk"], good_below=sum_before("good"))
    return ranked.agg(try_divide(concordant_pairs, total_pairs)).first()[0]


def accuracy(
    predictions: DataFrame, classes: Sequence[str] = ISSUE_TYPES
) -> float | None:
    """Compute the fraction of correct predictions for tickets whose issue type is in `classes`."""
    is_correct = col("issue_type") == col("predicted_type")
    labeled = predictions.filter(col("issue_type").isin(*classes))
    return labeled.agg(avg(is_correct.cast("double"))).first()[0]
