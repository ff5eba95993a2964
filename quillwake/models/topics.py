"""Topic modelling for edit comments.

Comments are short and cover a single subject, so each is assigned one topic by k-means on
L2-normalized term vectors. Tokens are runs of letters in any script. All are hashed, with no stop
word list or vocabulary, so the model is language-agnostic.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    when,
)

from quillwake.functions.events import all_not_null, extract_distinct_words
from quillwake.models.clustering import fit_kmeans
from quillwake.operators.ordered import top_per_group
from quillwake.session import materialize

OTHER_TOPIC = -1

# Link targets and section names say where a change was made, not what it was.
_LINK_OR_SECTION_PATTERN = r"\[\[[^\[\]]*+\]\]|/\*[^*]*+\*/"
_MAX_TOP_TERMS = 5


def comment_topics(
    lake: DataFrame,
    topics: int = 24,
    num_features: int = 1 << 14,
    max_iterations: int = 100,
) -> DataFrame:
    """Return the top `terms`, `comments` count and `share` per wiki, ingest day and topic.

    Only comments with no words are assigned `OTHER_TOPIC`.
    """
    comments = (
        lake.filter(all_not_null("wiki", "comment"))
        .withColumn(
            "words",
            sort_array(
                extract_distinct_words(
                    regexp_replace("comment", _LINK_OR_SECTION_PATTERN, " ")
                )
            ),
        )
        .groupBy("wiki", "ts", "words")
        .count()
    )
    comments = materialize(comments, "wordings")
    assignments = materialize(
        _with_topic(comments, topics, num_features, max_iterations), "topics"
    )
    daily_total = F.sum("comments").over(Window.partitionBy("wiki", "ts"))
    return (
        assignments.join(broadcast(_top_terms(assignments)), "topic", "left")
        .groupBy("wiki", "ts", "topic", coalesce("terms", lit("")).alias("terms"))
        .agg(F.sum("count").alias("comments"))
        .withColumn("share", col("comments") / daily_total)
    )


def _with_topic(
    comments: DataFrame, topics: int, num_features: int, max_iterations: int
) -> DataFrame:
    vectorizer = PipelineModel(
        [
            HashingTF(inputCol="words", outputCol="counts", numFeatures=num_features),
            Normalizer(inputCol="counts", outputCol="features"),
        ]
    )
    has_words = size("words") > 0
    word_set_counts = (
        comments.groupBy("words").agg(F.sum("count").alias("count")).filter(has_words)
    )
    model = fit_kmeans(
        vectorizer.transform(word_set_counts), topics, max_iterations=max_iterations
    )
    if model is None:
        return comments.withColumn("topic", lit(OTHER_TOPIC))
    topic = when(has_words, col("prediction")).otherwise(OTHER_TOPIC).alias("topic")
    return model.transform(vectorizer.transform(comments)).select(
        *comments.columns, topic
    )


def _top_terms(assignments: DataFrame) -> DataFrame:
    """Return one row of top terms per topic, excluding any below a third of its highest count."""
    term_counts = (
        assignments.withColumn("word", explode("words"))
        .groupBy("topic", "word")
        .agg(F.sum("count").alias("uses"))
    )
    ranked_terms = sort_array(collect_list(struct("place", "word")))["word"]
    return (
        top_per_group(term_counts, ["topic"], [desc("uses"), "word"], _MAX_TOP_TERMS)
        .withColumn("most", F.max("uses").over(Window.partitionBy("topic")))
        .filter(3 * col("uses") >= col("most"))
        .groupBy("topic")
        .agg(array_join(ranked_terms, " ").alias("terms"))
    )
