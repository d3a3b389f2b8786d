"""Classify products into sub-categories using the words in their names.

Each word votes for the sub-categories of the training products that contain it. Its label shares
are cubed so that a discriminative word ("mallet") outweighs many generic descriptive words.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    lower,
    regexp_extract_all,
    upper,
    when,
)

from linewright.distributed.lookup import Lookup
from linewright.operators.profiling import most_frequent_value
from linewright.schema import KEY
from linewright.sources.scratch import pin

HOLDOUT_MODULUS = 5

_VOTE_SCALE = 1000


def predict_sub_categories(lines: DataFrame) -> DataFrame:
    """Return one row per product name with its `role` and its known and predicted sub-category.

    A fifth of the labelled products are held out from training with the role `test`, so the result
    can also be used to estimate the accuracy of predictions for `unlabelled` products.
    """
    products = pin(_labelled_products(lines))
    train_df = products.where(col("role") == "train")
    predictions = (
        Lookup(_compute_word_votes(train_df), ["word"])
        .join(_tokenize_product_names(products))
        .groupBy("product_name", "label")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("product_name")
        .agg(most_frequent_value("label", "votes")["value"].alias("elected"))
    )
    counts = train_df.groupBy("known_sub_category").count()
    default_label = counts.agg(
        most_frequent_value("known_sub_category", "count")["value"]
    ).scalar()
    return products.join(predictions, "product_name", "left").select(
        *products.columns,
        coalesce("elected", default_label).alias("predicted_sub_category")
    )


def _labelled_products(lines: DataFrame) -> DataFrame:
    known_label = most_frequent_value("sub_category")["value"]
    role = (
        when(known_label.isNull(), "unlabelled")
        .when(F.min("first_key") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return (
        lines.where(col("product_name").isNotNull())
        .groupBy("product_name", "sub_category")
        .agg(count("*").alias("lines"), F.min(KEY).alias("first_key"))
        .groupBy("product_name")
        .agg(role.alias("role"), known_label.alias("known_sub_category"))
    )


def _tokenize_product_names(products: DataFrame) -> DataFrame:
    words = regexp_extract_all(lower(upper("product_name")), lit(r"\p{L}+"), 0)
    return products.withColumn("word", explode(array_distinct(words)))


def _compute_word_votes(train_df: DataFrame) -> DataFrame:
    """Compute integer vote weights per word and label, dropping label shares below 10%."""
    share = col("count") / (F.sum("count").over(Window.partitionBy("word")) + 1)
    return (
        _tokenize_product_names(train_df)
        .groupBy("word", col("known_sub_category").alias("label"))
        .count()
        .select("word", "label", floor(share**3 * _VOTE_SCALE).alias("vote"))
        .where(col("vote") > 0)
    )
