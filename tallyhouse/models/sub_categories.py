"""Sub-category prediction from product names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cleaning import NOT_AVAILABLE, ascii_lower
from tallyhouse.models import TRAIN, Predictions, row_use, evaluate_predictions
from tallyhouse.operators.lookup import lookup
from tallyhouse.storage.scratch import materialize

WORD_PATTERN = r"\p{L}+"
# Added to a token's count so that a token seen only once does not outrank a well-supported one.
SMOOTHING = 1.0


def predict_sub_categories(catalog: DataFrame) -> Predictions:
    """Predict the sub-category of every named product. IDs ending in 0 or 5 are held out for evaluation.

    The model is a decision list (Yarowsky, 1994): each token maps to its most frequent label, and a
    name takes the label of its highest-confidence token. A name usually has one informative noun among
    brands and adjectives, and this lets that noun determine the prediction. Names with no known token get
    the most common label. The model is a table with one row per token, so the vocabulary need not fit in memory.
    """
    products = materialize(
        catalog.filter(F.isnotnull("product_name"))
        .withColumn("label", F.nullif("sub_category", F.lit(NOT_AVAILABLE)))
        .select(
            "product_id",
            row_use("label", F.right("product_id", F.lit(1)).isin("0", "5")).alias(
                "row_use"
            ),
            "label",
            F.array_distinct(
                F.regexp_extract_all(
                    ascii_lower("product_name"), F.lit(WORD_PATTERN), 0
                )
            ).alias("words"),
        )
    )
    # Append an empty token to every name as a fallback that predicts the most common label.
    tokens = products.withColumn("word", F.explode(F.array_append("words", ""))).drop(
        "words"
    )
    votes = lookup(
        tokens, _build_decision_list(tokens.filter(F.col("row_use") == TRAIN)), "word"
    )
    predictions = votes.groupBy(
        "product_id", "row_use", F.col("label").alias("known_sub_category")
    ).agg(F.max("vote")["label"].alias("predicted_sub_category"))
    accuracy = F.avg(
        F.equal_null("known_sub_category", "predicted_sub_category").cast("int")
    )
    return evaluate_predictions(
        "sub-category model", materialize(predictions), accuracy=accuracy
    )


def _build_decision_list(training_tokens: DataFrame) -> DataFrame:
    label_counts = training_tokens.groupBy("word", "label").agg(
        F.count("*").alias("seen")
    )
    per_token = label_counts.groupBy("word").agg(
        F.max(F.struct("seen", "label")).alias("best"), F.sum("seen").alias("total")
    )
    confidence = F.when(F.col("word") == "", 0).otherwise(
        F.col("best.seen") / (F.col("total") + SMOOTHING)
    )
    return per_token.select(
        "word",
        F.struct(confidence.alias("reliability"), "best.seen", "best.label").alias(
            "vote"
        ),
    )
