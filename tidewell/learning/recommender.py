"""A product recommender trained on all page views with implicit-feedback matrix factorization.

Users and products get non-negative weights on a few latent factors. Products are ranked per factor,
and a user's candidates are the top unseen products for their highest-weighted factors. This avoids
both a self-join of views and a user-product cross join, so cost scales with the number of views.
"""

from datetime import datetime

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    zip_with,
)

from tidewell.functions.times import timestamp
from tidewell.operators.frames import union_all
from tidewell.operators.lookups import lookup_join
from tidewell.operators.ordered import sum_before, with_row_number, with_running
from tidewell.operators.versions import top_n_per_key
from tidewell.storage.scratch import materialize

NUM_RECOMMENDATIONS = 10

_VIEW_KEY = ["user_id", "product_id"]
_RANKS_PER_BLOCK = 1000


def viewed(sessions: DataFrame) -> DataFrame:
    """Return the distinct (`user_id`, `product_id`) pairs from the sessions' `products` arrays."""
    return sessions.select(
        "user_id", explode("products").alias("product_id")
    ).distinct()


def recommend_most_viewed(views: DataFrame) -> DataFrame:
    """Recommend to each user the unseen products with the most viewers."""
    global_ranking_id = lit(0).alias("chart")
    popularity = views.groupBy("product_id", global_ranking_id).agg(
        count("*").alias("strength")
    )
    users = views.groupBy("user_id", global_ranking_id).agg(count("*").alias("n_seen"))
    unseen = _get_top_unseen_products(popularity, users, views)
    return top_n_per_key(unseen, ["user_id"], ["place"], NUM_RECOMMENDATIONS).select(
        *_VIEW_KEY, "rank_no"
    )


def recommend(
    views: DataFrame,
    fallback: DataFrame,
    num_factors: int = 8,
    factors_per_user: int = 3,
) -> DataFrame:
    """Return each user's top unseen products by `score`, the dot product of their factor vectors.

    The model is trained on all views. A user's candidates are the products in `fallback` plus the
    top products for the user's `factors_per_user` highest-weighted factors.
    """
    if views.isEmpty():
        return fallback.select(
            "user_id", "rank_no", "product_id", lit(0.0).alias("score")
        )
    users, products = _factorise(views, num_factors)
    weights = products.select(
        "product_id", posexplode("appeal").alias("chart", "strength")
    )
    sort_keys = transform(
        "taste", lambda weight, index: struct(-weight, index.alias("chart"))
    )
    top_factors = explode(F.slice(sort_array(sort_keys), 1, factors_per_user)["chart"])
    user_factors = users.select("user_id", "n_seen", top_factors.alias("chart"))
    candidates = union_all(
        [
            _get_top_unseen_products(
                weights.filter("strength > 0"), user_factors, views
            ),
            fallback,
        ]
    )
    candidates = lookup_join(
        materialize(candidates.select(_VIEW_KEY).distinct()), products, ["product_id"]
    )
    terms = zip_with("taste", "appeal", lambda x, y: x.cast("double") * y)
    scored = candidates.join(users, "user_id").withColumn(
        "score", aggregate(terms, lit(0.0), _add)
    )
    top_n = top_n_per_key(
        scored, ["user_id"], [desc("score"), "product_id"], NUM_RECOMMENDATIONS
    )
    return top_n.select("user_id", "rank_no", "product_id", "score")


def to_recommendation_lists(
    recommended: DataFrame, generated_at: datetime
) -> DataFrame:
    """Collect one ranked product list per user, matching the `user_recommendations` schema."""
    ranked = sort_array(collect_list(struct("rank_no", "product_id")))
    return recommended.groupBy("user_id").agg(
        ranked["product_id"].alias("recommended_products"),
        timestamp(generated_at).alias("last_updated"),
        timestamp(generated_at).alias("last_modified"),
    )


def count_hits(recommended: DataFrame, test_views: DataFrame) -> int:
    """Count the users who viewed at least one of their recommended products in `test_views`."""
    return (
        recommended.join(test_views, _VIEW_KEY, "left_semi")
        .select("user_id")
        .distinct()
        .count()
    )


def _factorise(views: DataFrame, num_factors: int) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the user factors (`taste`, with `n_seen`) and item factors (`appeal`)."""

    def build_index(id_column: str, index_column: str) -> DataFrame:
        counts = views.groupBy(id_column).agg(count("*").alias("n_seen"))
        return materialize(with_row_number(counts, [id_column], index_column))

    users = build_index("user_id", "user")
    products = build_index("product_id", "item").drop("n_seen")
    ratings = materialize(lookup_join(views, users, ["user_id"]))
    # Downweight very active users, such as the guest account, whose views are less informative.
    confidence = F.pow("n_seen", -0.5).alias("rating")
    ratings = lookup_join(ratings, products, ["product_id"]).select(
        "user", "item", confidence
    )
    num_blocks = views.sparkSession.sparkContext.defaultParallelism
    als = ALS(
        rank=num_factors,
        implicitPrefs=True,
        nonnegative=True,
        alpha=10,
        regParam=0.3,
        seed=1,
    )
    model = als.setNumBlocks(num_blocks).setMaxIter(8).fit(materialize(ratings))
    return (
        materialize(users.join(model.userFactors.toDF("user", "taste"), "user")),
        materialize(products.join(model.itemFactors.toDF("item", "appeal"), "item")),
    )


def _get_top_unseen_products(
    weights: DataFrame, users: DataFrame, views: DataFrame
) -> DataFrame:
    """Return at least the top `NUM_RECOMMENDATIONS` unseen products per user and ranking (`chart`).

    Products are ranked by `strength`. For a user with n viewed products, only the top
    n + `NUM_RECOMMENDATIONS` ranks are needed. These ranks are generated in repartitioned blocks
    to handle skew, since a single task could not generate them all for a very active user.
    """
    ranked = weights.withColumns({"weakness": -col("strength"), "one": lit(1)})
    ranked = with_running(
        ranked, ["chart"], ["weakness", "product_id"], place=sum_before("one")
    )
    max_rank = col("n_seen") + NUM_RECOMMENDATIONS - 1
    block_end = least(col("block") + _RANKS_PER_BLOCK - 1, max_rank)
    user_ranks = (
        users.withColumn(
            "block", explode(sequence(lit(0), max_rank, lit(_RANKS_PER_BLOCK)))
        )
        .repartition(
            views.sparkSession.sparkContext.defaultParallelism, "user_id", "block"
        )
        .select(
            "user_id", "chart", explode(sequence("block", block_end)).alias("place")
        )
    )
    rankings = materialize(ranked.select("chart", "place", "product_id"))
    return lookup_join(user_ranks, rankings, ["chart", "place"]).join(
        views, _VIEW_KEY, "left_anti"
    )


def _add(total: Column, term: Column) -> Column:
    return total + term
