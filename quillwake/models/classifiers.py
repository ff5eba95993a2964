"""Binary classifiers for change events, using logistic regression on hashed features."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    log1p,
    regexp_replace,
    signum,
    transform,
)

from quillwake.functions.events import (
    all_not_null,
    page_key,
    whole_number,
    extract_distinct_words,
)
from quillwake.operators.changes import with_event_fields
from quillwake.operators.columns import with_pushdown_barrier
from quillwake.operators.ordered import first_per_key
from quillwake.schemas import RECORD_POSITION, column_name
from quillwake.session import materialize

log = logging.getLogger(__name__)

_NUM_FEATURES = 1 << 16
_NUMBER_OR_LINK_PATTERN = r"[0-9]+|\[\[[^\[\]]*+\]\]"
_IP_ADDRESS_PATTERN = r"\A([0-9.]+|[0-9A-Fa-f]*:[0-9A-Fa-f:]+)\z"


def predict_bot_probabilities(
    lake: DataFrame, first_scored_day: str, max_iterations: int = 40
) -> DataFrame:
    """Predict `p_bot` for rows ingested on or after `first_scored_day`, training on earlier days.

    The features exclude the user and the `bot` flag, so rows with an unreliable flag can be scored.
    """
    features = _hash_features(
        type=col("type"),
        namespace=col("namespace"),
        wiki=col("wiki"),
        kind=concat_ws("/", "wiki", "type", "namespace"),
        page=page_key(),
    )
    events = lake.select("meta_id", "ts", "bot", features.alias("traits"))
    train_df = events.filter(
        (col("ts") < first_scored_day) & col("bot").isin("true", "false")
    )
    scoring_df = events.filter(col("ts") >= first_scored_day)
    return _fit_and_predict(
        scoring_df, "p_bot", train_df, col("bot") == "true", max_iterations
    )


def predict_revert_risks(
    records: DataFrame, first_scored_second: int, max_iterations: int = 40
) -> DataFrame:
    """Return predicted revert `risk` and the actual outcome for edits from the given epoch second.

    The model trains on earlier edits. To avoid leakage, their labels use only reverts made before
    the cutoff.
    """
    edits = materialize(_extract_edits(records), "edits")
    is_training = col("second") < first_scored_second
    train_df = _with_revert_label(edits.filter(is_training))
    scoring_df = (
        _with_revert_label(edits)
        .filter(~is_training)
        .select("wiki", "revision", "undone", "traits")
    )
    return _fit_and_predict(scoring_df, "risk", train_df, col("undone"), max_iterations)


def _extract_edits(records: DataFrame) -> DataFrame:
    """Extract edits and their features, deduplicated to the earliest record per revision."""
    numeric_fields = {
        "revision": "revision.new",
        "parent": "revision.old",
        "size": "length.new",
        "size_before": "length.old",
        "second": "timestamp",
    }
    string_fields = (
        "wiki",
        "title",
        "user",
        "comment",
        "bot",
        "minor",
        "patrolled",
        "namespace",
    )
    events = with_pushdown_barrier(
        with_event_fields(records, *string_fields, *numeric_fields.values()),
        **{
            name: whole_number(col(column_name(field)))
            for name, field in numeric_fields.items()
        },
    ).filter(all_not_null("wiki", *numeric_fields))

    size_delta = col("size") - col("size_before")
    features = _hash_features(
        growth=signum(size_delta) * ceil(log1p(F.abs(size_delta))),
        anonymous=col("user").rlike(_IP_ADDRESS_PATTERN),
        user=col("user"),
        page=page_key(),
        **{name: col(name) for name in ("bot", "minor", "patrolled", "namespace")},
    )
    first_records = first_per_key(
        events, ["wiki", "revision"], ["sent_at", *RECORD_POSITION]
    )
    return first_records.select("wiki", *numeric_fields, features.alias("traits"))


def _with_revert_label(edits: DataFrame) -> DataFrame:
    """Add `undone`, true if an edit changed the page size and a child revision restored it."""
    revert_keys = edits.filter(col("parent") != col("revision")).select(
        "wiki", col("parent").alias("revision"), col("size").alias("size_before")
    )
    revert_lookup = revert_keys.distinct().withColumn("restored", lit(True))
    is_reverted = col("restored").isNotNull() & (col("size") != col("size_before"))
    return edits.join(revert_lookup, revert_keys.columns, "left").withColumn(
        "undone", is_reverted
    )


def _hash_features(**features: Column) -> Column:
    """Hash each named feature, the normalized comment and its distinct words into an array."""
    comment = col("comment")
    features["wording"] = regexp_replace(comment, _NUMBER_OR_LINK_PATTERN, "0")
    hashes = array(*(F.hash(lit(name), value) for name, value in features.items()))
    return concat(
        hashes,
        transform(
            extract_distinct_words(coalesce(comment, lit(""))), lambda w: F.hash(w)
        ),
    )


def _fit_and_predict(
    scoring_df: DataFrame,
    output_col: str,
    train_df: DataFrame,
    label: Column,
    max_iterations: int,
) -> DataFrame:
    """Fit on `train_df` and replace `traits` in `scoring_df` with the positive-class probability.

    Falls back to 0.5 unless the training data contains both classes.
    """
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    examples = materialize(
        train_df.select("traits", label.cast("int").alias("label")), "examples"
    )
    if examples.select("label").distinct().count() < 2:
        return scoring_df.drop("traits").withColumn(output_col, lit(0.5))

    estimator = LogisticRegression(regParam=0.001, standardization=False, tol=1e-4)
    model = estimator.setMaxIter(max_iterations).fit(hashing_tf.transform(examples))
    if model.summary.totalIterations >= max_iterations:
        log.warning(
            "%s had not settled after %d steps; raise max_iterations",
            output_col,
            max_iterations,
        )
    predictions = model.transform(hashing_tf.transform(scoring_df))
    probability = vector_to_array("probability")[1].alias(output_col)
    return predictions.select(*scoring_df.drop("traits").columns, probability)
