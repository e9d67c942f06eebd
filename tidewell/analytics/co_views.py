"""Product co-view analysis: products viewed in the same session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    col,
    collect_list,
    count,
    desc,
    equal_null,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    sqrt,
    stack,
    struct,
    when,
    zeroifnull,
)

from tidewell.analytics.products import get_session_products
from tidewell.operators.lookups import lookup_join
from tidewell.operators.ordered import with_row_number
from tidewell.operators.overlaps import top_overlaps
from tidewell.operators.versions import top_n_per_key
from tidewell.storage.scratch import materialize, materialize_with_metrics

# Only sessions with at most this many products are exploded into pairs, which bounds the fan-out
# per view. Longer sessions are still counted, by `_add_long_session_counts`.
MAX_SHORT_SESSION_PRODUCTS = 256

# Spark sizes partitions by compressed bytes, which would put too many integer pairs in each task.
PAIRS_PER_TASK = 250_000

_PAIR_COLUMNS = ["product", "other"]


def find_co_viewed_products(
    sessions: DataFrame, limit: int = 5, short_session: int = MAX_SHORT_SESSION_PRODUCTS
) -> DataFrame:
    """Return each product's top `limit` co-viewed products by exact shared session count.

    Ties are broken by the smaller id. `cosine` is the cosine similarity of the two products'
    session sets. Pairs far outnumber products, so ids are encoded as order-preserving integers
    to reduce shuffle size.
    """
    session = monotonically_increasing_id().alias("session")
    session_products = materialize(
        get_session_products(sessions).select(session, "products")
    )
    totals = (
        _explode_views(session_products)
        .groupBy("id")
        .agg(count("*").cast("double").alias("total"))
    )
    product_index = with_row_number(totals, ["id"], "product", task_per_slice=False)

    size = F.size("products")
    is_short = size <= short_session
    baskets, (max_basket_size, n_pairs) = materialize_with_metrics(
        _build_baskets(session_products, product_index),
        longest=zeroifnull(F.max(size)),
        n_pairs=zeroifnull(F.sum(when(is_short, size / 2 * (size - 1)))),
    )
    n_partitions = int(n_pairs // PAIRS_PER_TASK) + 1
    pairs = _count_pairs(baskets.filter(is_short).repartition(n_partitions, "products"))
    if max_basket_size > short_session:
        pair_counts = _add_long_session_counts(
            pairs, baskets.filter(~is_short), limit, n_partitions
        )
    else:
        pair_counts = _symmetrize_pairs(pairs, n_partitions)

    cosine = col("shared_sessions") / sqrt(col("total") * col("other_total"))
    return (
        _select_top_pairs(pair_counts, limit)
        .join(product_index.toDF("product", "product_id", "total"), "product")
        .join(product_index.toDF("other", "other_product_id", "other_total"), "other")
        .withColumn("cosine", cosine)
        .select(
            "product_id", "rank_no", "other_product_id", "shared_sessions", "cosine"
        )
    )


def _explode_views(session_products: DataFrame) -> DataFrame:
    return session_products.select("session", explode("products").alias("id"))


def _build_baskets(session_products: DataFrame, product_index: DataFrame) -> DataFrame:
    """Return distinct multi-product baskets as sorted indices. `weight` is the session count."""
    return (
        lookup_join(
            _explode_views(session_products.filter(F.size("products") > 1)),
            product_index,
            ["id"],
        )
        .groupBy("session")
        .agg(sort_array(collect_list("product")).alias("products"))
        .groupBy("products")
        .agg(F.min("session").alias("basket"), count("*").alias("weight"))
    )


def _count_pairs(baskets: DataFrame) -> DataFrame:
    """Count shared sessions per unordered product pair, with the smaller index first."""
    remaining_products = F.slice("products", col("position") + 2, F.size("products"))
    return (
        baskets.select("*", posexplode("products").alias("position", "product"))
        .select("weight", "product", explode(remaining_products).alias("other"))
        .groupBy(_PAIR_COLUMNS)
        .agg(F.sum("weight").alias("shared_sessions"))
    )


def _symmetrize_pairs(pairs: DataFrame, n_partitions: int) -> DataFrame:
    """Emit each pair in both directions, evenly partitioned for the top-N sort and filter."""
    directions = stack(lit(2), "product", "other", "other", "product").alias(
        *_PAIR_COLUMNS
    )
    return pairs.repartition(n_partitions, "other", "product").select(
        directions, "shared_sessions"
    )


def _select_top_pairs(pair_counts: DataFrame, limit: int) -> DataFrame:
    return top_n_per_key(
        pair_counts, ["product"], [desc("shared_sessions"), "other"], limit
    )


def _add_long_session_counts(
    pairs: DataFrame, baskets: DataFrame, limit: int, n_partitions: int
) -> DataFrame:
    """Return top-N candidate pairs, counting long sessions without exploding them into pairs.

    For pairs seen in short sessions, intersect the two products' long-session lists to complete
    the count, then keep the top `limit` per product. Any other pair is ranked by long sessions
    alone, so it can only qualify as one of a product's top overlaps. One extra overlap is
    requested because a product may match itself.
    """
    session_lists = materialize(
        baskets.select(struct("basket", "weight").alias("session"), "products")
        .withColumn("id", explode("products"))
        .groupBy("id")
        .agg(sort_array(collect_list("session")).alias("sets"))
    )
    shared_weights = array_intersect("sets", "other_sets")["weight"]
    long_session_count = aggregate(
        shared_weights, lit(0).cast("long"), lambda acc, x: acc + x
    )
    pair_counts = (
        pairs.join(session_lists.toDF("product", "sets"), "product", "left")
        .join(session_lists.toDF("other", "other_sets"), "other", "left")
        .withColumn(
            "shared_sessions", col("shared_sessions") + zeroifnull(long_session_count)
        )
    )
    top_pairs = _select_top_pairs(
        _symmetrize_pairs(pair_counts, n_partitions), limit
    ).drop("rank_no")
    candidates = top_pairs.union(top_overlaps(session_lists, limit + 1)).filter(
        ~equal_null(*_PAIR_COLUMNS)
    )
    return candidates.groupBy(_PAIR_COLUMNS).agg(
        F.max("shared_sessions").alias("shared_sessions")
    )
