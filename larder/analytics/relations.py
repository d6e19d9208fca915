"""Product relationship reports based on shared ASINs, bought-together lists and reviewers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.cooccurrence import top_cooccurring_items
from larder.operators.graphs import connected_components, page_rank
from larder.operators.joins import skew_safe_join
from larder.sources.tables import SourceTables
from larder.workspace import checkpoint

CO_REVIEWED_PRODUCTS_LIMIT = 10
RANK_ITERATIONS = 20


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group parent products into connected components linked by shared ASINs.

    Each family's id is its minimum `parent_asin`.
    """
    reviews = SourceTables(spark, data_dir).reviews
    valid_reviews = reviews.filter((F.col("asin") != "") & (F.col("parent_asin") != ""))
    variants = checkpoint(
        valid_reviews.groupBy("asin", F.col("parent_asin").alias("node")).count()
    )
    # Linking each parent to its ASIN's minimum parent gives the same components as all-pairs edges.
    min_parents = (
        variants.groupBy("asin")
        .agg(F.min("node").alias("target"), F.count("*").alias("parents"))
        .filter(F.col("parents") > 1)
    )
    edges = skew_safe_join(variants, min_parents, "asin").withColumnRenamed(
        "node", "source"
    )
    nodes = variants.groupBy("node").agg(F.sum("count").alias("reviews"))
    components = checkpoint(connected_components(nodes, edges))
    families = components.groupBy("component").agg(
        F.min("node").alias("family_id"),
        F.count("*").alias("family_size"),
        F.sum("reviews").alias("family_reviews"),
    )
    return skew_safe_join(components, families, "component").select(
        F.col("node").alias("parent_asin"), "family_id", "family_size", "family_reviews"
    )


def bundle_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the bought-together graph to find an assortment's most central products."""
    products = SourceTables(spark, data_dir).products
    nodes = checkpoint(
        products.select(F.col("parent_asin").alias("node")).dropna().distinct()
    )
    candidate_edges = (
        _get_bought_together_pairs(products)
        .toDF("source", "target")
        .filter(F.col("source") != F.col("target"))
    )
    edges = checkpoint(
        skew_safe_join(candidate_edges, nodes.toDF("target"), "target", "left_semi")
    )
    degrees = (
        edges.select(F.posexplode(F.array("source", "target")).alias("end", "node"))
        .groupBy("node")
        .agg(
            F.count_if(F.col("end") == 1).alias("in_degree"),
            F.count_if(F.col("end") == 0).alias("out_degree"),
        )
    )
    return (
        page_rank(nodes, edges, RANK_ITERATIONS)
        .join(degrees, "node", "left")
        .fillna(0, ["in_degree", "out_degree"])
        .select(F.col("node").alias("parent_asin"), "in_degree", "out_degree", "score")
    )


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's most frequently co-reviewed products, flagging existing bundles."""
    tables = SourceTables(spark, data_dir)
    edges = checkpoint(get_user_product_pairs(tables.reviews))
    reviewer_counts = edges.groupBy("item").count()
    item_pairs = top_cooccurring_items(edges, CO_REVIEWED_PRODUCTS_LIMIT)
    item_pairs = skew_safe_join(
        item_pairs, reviewer_counts.toDF("item", "audience"), "item"
    )
    item_pairs = skew_safe_join(
        item_pairs, reviewer_counts.toDF("other", "other_audience"), "other"
    )
    bundled_pairs = (
        _get_bought_together_pairs(tables.products)
        .toDF("item", "other")
        .withColumn("bundled", F.lit(True))
    )
    shared_count = F.col("shared")
    return item_pairs.join(bundled_pairs, ["item", "other"], "left").select(
        F.col("item").alias("parent_asin"),
        "position",
        F.col("other").alias("other_parent_asin"),
        shared_count.alias("shared_reviewers"),
        (
            shared_count / (F.col("audience") + F.col("other_audience") - shared_count)
        ).alias("jaccard"),
        F.isnotnull("bundled").alias("already_bundled"),
    )


def get_user_product_pairs(reviews: DataFrame) -> DataFrame:
    """Return distinct non-null (user_id, parent_asin) pairs as columns (owner, item)."""
    valid_reviews = reviews.filter(F.isnotnull("user_id") & F.isnotnull("parent_asin"))
    return (
        valid_reviews.select("user_id", "parent_asin").distinct().toDF("owner", "item")
    )


def _get_bought_together_pairs(products: DataFrame) -> DataFrame:
    """Explode all product records' `bought_together` into distinct (parent_asin, partner) pairs."""
    pairs = products.select(
        "parent_asin", F.explode("bought_together").alias("partner")
    )
    return pairs.dropna().distinct()
