"""Predict a product's category from its text to detect miscategorized products.

Each word votes for the categories in which it is clearly overrepresented relative to their size.
The model consists only of counts, so subtracting one gives an exact leave-one-out prediction.
A product's own category therefore never leaks into its suggestion.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from tillbook.functions.money import sum_or_zero
from tillbook.runtime import materialize
from tillbook.scaling.joins import look_up

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Added to a word's product count to down-weight rare words.
SMOOTHING = 5
# A word's votes sum to less than 1, so it votes for fewer than 1 / MIN_VOTE categories.
MIN_VOTE = 0.1
# Votes are summed as fixed-point integers so that ties do not depend on summation order.
VOTE_SCALE = 1_000_000


def product_category_suggestions(products: DataFrame) -> DataFrame:
    """Return each product with its top category by word votes and a ``confidence``.

    A product with no votes falls back to the largest category among the other products, with
    confidence 0. The suggestion is null only if there is no other product.
    """
    category_sizes = products.groupBy("product_cat_id").agg(
        count("*").alias("category_size")
    )
    words = _words(products)
    word_votes = materialize(_compute_word_votes(words, category_sizes), "word-votes")

    is_own = col("category") == col("product_cat_id")
    ranking_key = struct("votes", -col("category").cast("long"))
    predictions = (
        look_up(words, word_votes, ["word"])
        .withColumn(
            "vote", when(is_own, col("vote_if_own")).otherwise(col("vote_if_other"))
        )
        .where(col("vote").isNotNull())
        .groupBy("product_id", "category")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("product_id")
        .agg(
            max_by("category", ranking_key).alias("category"),
            (F.max("votes") / (F.sum("votes") + MIN_VOTE * VOTE_SCALE)).alias(
                "confidence"
            ),
        )
    )
    return products.join(predictions, "product_id", "left").select(
        "product_id",
        "product_cat_id",
        coalesce("category", _largest_other_category(category_sizes)).alias(
            "suggested_cat_id"
        ),
        coalesce("confidence", lit(0.0)).alias("confidence"),
    )


def _words(products: DataFrame) -> DataFrame:
    """Return one row per product and word hash. Name and description words hash differently."""
    texts = posexplode(array("product_name", "product_desc")).alias("field", "text")
    tokens = array_distinct(regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0))
    return (
        products.select("product_id", "product_cat_id", texts)
        .withColumn("token", explode(tokens))
        .select(
            "product_id", "product_cat_id", xxhash64("field", "token").alias("word")
        )
    )


def _compute_word_votes(words: DataFrame, category_sizes: DataFrame) -> DataFrame:
    """Compute each word's leave-one-out vote per ``category``, for products in and outside it."""
    category_count, product_count = category_sizes.agg(
        count("*"), sum_or_zero("category_size")
    ).first()
    others_with_word = col("with_word") - 1

    def compute_vote(own_count: int) -> Column:
        expected = others_with_word * (
            (col("category_size") - own_count) / max(product_count - 1, 1)
        )
        excess = (col("count") - own_count - expected) / (others_with_word + SMOOTHING)
        return when(excess > MIN_VOTE, (excess * VOTE_SCALE).cast("long"))

    word_counts = words.groupBy("word", "product_cat_id").count()
    return (
        look_up(word_counts, category_sizes, ["product_cat_id"], size=category_count)
        .withColumn("with_word", F.sum("count").over(Window.partitionBy("word")))
        .select(
            "word",
            col("product_cat_id").alias("category"),
            compute_vote(1).alias("vote_if_own"),
            compute_vote(0).alias("vote_if_other"),
        )
        .dropna(how="all", subset=["vote_if_own", "vote_if_other"])
    )


def _largest_other_category(category_sizes: DataFrame) -> Column:
    """Return the largest category, excluding the current product. Ties go to the lower id."""
    top_two = category_sizes.orderBy(desc("category_size"), "product_cat_id").take(2)
    if not top_two:
        return lit(None).cast("int")
    (largest, size), *runner_up = top_two
    remaining = [
        (category, n) for category, n in [(largest, size - 1), *runner_up] if n > 0
    ]
    largest_remaining, _ = min(
        remaining, key=lambda pair: (-pair[1], pair[0]), default=(None, 0)
    )
    return when(col("product_cat_id") == largest, largest_remaining).otherwise(largest)
