"""Market reports by category, price band and store."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder import catalog
from larder.functions.dates import month_index, month_start
from larder.functions.numbers import parse_price, integer_divide
from larder.functions.ratings import is_low_rating, is_rated, stars
from larder.operators.joins import skew_safe_join
from larder.operators.ranking import first_per_key
from larder.operators.running import with_exclusive_running_total
from larder.plans.cleaning import read_usable_pairs
from larder.schemas import ORIGIN
from larder.sources.tables import SourceTables
from larder.workspace import checkpoint

NUM_PRICE_BANDS = 5


def cube_dimension_label(dimension: str) -> Column:
    """Return a cube dimension as a string, or '*' in subtotal rows that aggregate over it."""
    is_total = F.grouping(dimension) == 1
    return F.when(is_total, "*").otherwise(F.col(dimension).cast("string"))


def aggregate_ratings(reviews: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute `review_count` and `rating_sum` per group, over reviews with a valid rating."""
    grouped = reviews.filter(is_rated()).groupBy(*group_cols)
    return grouped.agg(
        F.count("*").alias("review_count"), F.sum("rating").alias("rating_sum")
    )


def monthly_category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly review count, mean rating, share and year-over-year growth per category."""
    tables = SourceTables(spark, data_dir)
    dated_reviews = catalog.with_category(
        tables.reviews.filter(F.col("timestamp_ms") > 0), tables.products
    )
    monthly_totals = aggregate_ratings(
        dated_reviews, "category", month_start("timestamp_ms").alias("month_start")
    )
    review_count = F.col("review_count")
    month_window = Window.partitionBy("category").orderBy(month_index("month_start"))
    year_ago_count = F.coalesce(
        F.sum(review_count).over(month_window.rangeBetween(-12, -12)), F.lit(0)
    )
    return monthly_totals.select(
        "category",
        "month_start",
        review_count,
        (F.col("rating_sum") / review_count).alias("mean_rating"),
        (
            review_count / F.sum(review_count).over(Window.partitionBy("month_start"))
        ).alias("month_share"),
        year_ago_count.alias("year_ago_count"),
    ).withColumn("growth", F.try_divide(review_count, "year_ago_count"))


def rating_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned, deduplicated reviews over a cube of category, year and verified status."""
    dimensions = ["category", "year", "verified"]
    pairs = (
        read_usable_pairs(SourceTables(spark, data_dir))
        .filter(F.col("user_id").isNotNull())
        .withColumnRenamed("verified_purchase", "verified")
        .select("user_id", "asin", "rating", *dimensions, *ORIGIN.names)
    )
    totals = (
        first_per_key(pairs, ["user_id", "asin"], ORIGIN.names)
        .cube(*dimensions)
        .agg(
            F.struct(
                *(cube_dimension_label(name).alias(name) for name in dimensions)
            ).alias("labels"),
            F.count("*").alias("review_count"),
            F.count_distinct("user_id").alias("reviewers"),
            F.avg(stars()).alias("mean_rating"),
        )
    )
    return totals.select("labels.*", "review_count", "reviewers", "mean_rating")


def store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-store metrics for reach, returning customers, ratings and verified purchases."""
    tables = SourceTables(spark, data_dir)
    rated_reviews = catalog.with_store(
        tables.reviews.filter(is_rated()), tables.products
    )
    user_product_totals = rated_reviews.groupBy("store", "user_id", "parent_asin").agg(
        F.count("*").alias("reviews"),
        F.sum("rating").alias("stars"),
        F.count_if(is_low_rating()).alias("negative"),
        F.count_if("verified_purchase").alias("verified"),
    )
    # Grouping sets produce each store's per-customer and per-product rows in a single pass.
    sum_exprs = [
        F.sum(name).alias(name) for name in ("reviews", "stars", "negative", "verified")
    ]
    subtotals = user_product_totals.groupingSets(
        [("store", "user_id"), ("store", "parent_asin")],
        "store",
        "user_id",
        "parent_asin",
    ).agg(F.count("*").alias("partners"), *sum_exprs)

    def sum_product_rows(col_name: str) -> Column:
        return F.sum(F.when(F.isnotnull("parent_asin"), F.col(col_name)))

    return subtotals.groupBy("store").agg(
        sum_product_rows("reviews").alias("review_count"),
        F.count("parent_asin").alias("product_count"),
        F.count("user_id").alias("reviewers"),
        F.count_if(F.isnotnull("user_id") & (F.col("partners") > 1)).alias(
            "returning_reviewers"
        ),
        (sum_product_rows("stars") / sum_product_rows("reviews")).alias("mean_rating"),
        (sum_product_rows("negative") / sum_product_rows("reviews")).alias(
            "negative_share"
        ),
        (sum_product_rows("verified") / sum_product_rows("reviews")).alias(
            "verified_share"
        ),
    )


def price_band_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews and ratings by category and price quintile. Equal prices share a band."""
    tables = SourceTables(spark, data_dir)
    priced_products = (
        catalog.get_product_categories(tables.products, "price")
        .withColumn("price", parse_price(F.col("price")))
        .filter(F.col("price").isNotNull())
        .join(aggregate_ratings(tables.reviews, "parent_asin"), "parent_asin", "left")
    )
    price_points = checkpoint(
        priced_products.groupBy("category", "price").agg(
            F.count("*").alias("products"),
            F.sum("review_count").alias("review_count"),
            F.sum("rating_sum").alias("rating_sum"),
        )
    )
    # Bucket prices in steps of about 0.1% so that no task has to sort an entire category.
    bucket_fns = [lambda price: F.floor(F.asinh(price) * 1000)]
    ranked = with_exclusive_running_total(
        price_points, F.col("products"), "price", bucket_fns, ["category"]
    )
    category_sizes = price_points.groupBy("category").agg(
        F.sum("products").alias("category_size")
    )
    band = 1 + integer_divide(
        NUM_PRICE_BANDS * F.col("total_before"), F.col("category_size")
    )
    return (
        skew_safe_join(ranked, category_sizes, "category")
        .groupBy("category", band.cast("int").alias("band"))
        .agg(
            F.sum("products").alias("product_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.coalesce(F.sum("review_count"), F.lit(0)).alias("review_count"),
            (F.sum("rating_sum") / F.sum("review_count")).alias("mean_rating"),
        )
    )


def category_tree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up product, review and reviewer counts and mean rating to every category tree node."""
    tables = SourceTables(spark, data_dir)
    product_paths = catalog.deduplicate_products(tables.products, "categories").select(
        "parent_asin", _category_path(F.col("categories")).alias("names")
    )
    # Pre-aggregate products and reviews per leaf category before exploding to its ancestors.
    product_counts = _group_by_path_prefix(product_paths.groupBy("names").count()).agg(
        F.sum("count").alias("product_count")
    )
    categorized_reviews = skew_safe_join(tables.reviews, product_paths, "parent_asin")
    review_stats = _group_by_path_prefix(
        aggregate_ratings(categorized_reviews, "names", "user_id")
    ).agg(
        F.sum("review_count").alias("review_count"),
        F.count_distinct("user_id").alias("reviewers"),
        (F.sum("rating_sum") / F.sum("review_count")).alias("mean_rating"),
    )
    node_stats = product_counts.join(review_stats, ["depth", "path"], "left")
    return node_stats.fillna(0, ["review_count", "reviewers"])


def _category_path(categories: Column) -> Column:
    """Return the category names before the first null, or ['unspecified'] if there are none."""
    null_flags = F.array_append(
        F.transform(categories, lambda name: name.isNull()), True
    )
    path_length = (F.array_position(null_flags, True) - 1).cast("int")
    return F.when(path_length > 0, F.slice(categories, 1, path_length)).otherwise(
        F.lit(["unspecified"])
    )


def _group_by_path_prefix(df: DataFrame):
    """Explode each row to every prefix of its `names` path, then group by depth and path."""
    exploded = df.withColumn("depth", F.explode(F.sequence(F.lit(1), F.size("names"))))
    path = F.array_join(F.slice("names", 1, F.col("depth")), " > ")
    return exploded.groupBy("depth", path.alias("path"))
