"""Topic modeling for support tickets."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    col,
    explode,
    get,
    lit,
    max_by,
    struct,
    unwrap_udt,
    when,
)

from tidewell.functions.columns import prevent_inlining
from tidewell.functions.text import words
from tidewell.operators.frames import from_rows
from tidewell.operators.versions import get_latest_versions
from tidewell.storage.scratch import materialize, materialize_with_count

TERMS_PER_TOPIC = 6

# Upper bound on the hashed feature space. A larger vocabulary makes collisions unavoidable.
MAX_FEATURES = 2**20


def discover_topics(
    tickets: DataFrame, model_path: str, topics: int = 8, max_iter: int = 12
) -> DataFrame:
    """Fit an LDA model on all messages and return each ticket's topic distribution as `mix`.

    `topic` is the dominant topic, `topic_share` its weight and `topic_terms` its top terms.
    All four columns are null for tickets that contain only stop words. The model is saved to
    `model_path`.
    """
    tokens = words(array_join("messages", " ")).alias("tokens")
    tokenized = materialize(
        get_latest_versions(tickets, "ticket_id").select(
            "ticket_id", "issue_type", tokens
        )
    )
    remover = StopWordsRemover(inputCol="tokens", outputCol="words", locale="en_US")
    words_df = remover.transform(tokenized).select(explode("words").alias("word"))
    vocabulary, vocab_size = materialize_with_count(words_df.groupBy("word").count())
    # Oversize the feature space to keep hash collisions rare.
    n_features = min(2 ** (vocab_size.bit_length() + 6), MAX_FEATURES)
    hasher = HashingTF(numFeatures=n_features, inputCol="words", outputCol="features")
    vectorizer = PipelineModel([remover, hasher])
    lda = LDA(
        k=topics, maxIter=max_iter, subsamplingRate=1.0, learningOffset=1.0, seed=1
    )
    # An empty placeholder document adds no signal, but lets LDA fit when the input has no rows.
    placeholder_df = from_rows(tickets.sparkSession, [[[]]], "tokens ARRAY<STRING>")
    training_df = vectorizer.transform(tokenized.select("tokens").union(placeholder_df))
    lda_model = lda.fit(materialize(training_df.select("features")))
    model = PipelineModel([vectorizer, lda_model])
    model.save(model_path)
    return _add_topic_columns(
        model.transform(tokenized), _get_top_terms(lda_model, hasher, vocabulary)
    )


def _get_top_terms(
    model: LDAModel, hasher: HashingTF, vocabulary: DataFrame
) -> list[list[str]]:
    """Return each topic's top terms, mapping each hashed feature to its most frequent word."""
    topics = [
        topic.termIndices
        for topic in sorted(model.describeTopics(TERMS_PER_TOPIC).collect())
    ]
    feature = unwrap_udt("features")["indices"][0].alias("feature")
    word_by_index = dict(
        hasher.transform(vocabulary.withColumn("words", array("word")))
        .select(feature, "word", "count")
        .filter(col("feature").isin([index for topic in topics for index in topic]))
        .groupBy("feature")
        .agg(max_by("word", struct("count", "word")))
        .collect()
    )
    return [
        [word_by_index[index] for index in topic if index in word_by_index]
        for topic in topics
    ]


def _add_topic_columns(tickets: DataFrame, topic_terms: list[list[str]]) -> DataFrame:
    distribution = vector_to_array(col("topicDistribution"))
    max_weight = array_max("mix")
    return (
        tickets.withColumn("mix", prevent_inlining(distribution))
        .withColumn("mix", when(max_weight > 0, col("mix")))
        .withColumn("topic", array_position("mix", max_weight).cast("int") - 1)
        .select(
            "ticket_id",
            "issue_type",
            "topic",
            max_weight.alias("topic_share"),
            get(lit(topic_terms).cast("array<array<string>>"), "topic").alias(
                "topic_terms"
            ),
            "mix",
        )
    )
