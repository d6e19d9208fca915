"""Data quality audits of the raw files and lines, before the merge step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import naming, variants
from larder.operators.joins import skew_safe_join
from larder.operators.partitioning import repartition_small_input
from larder.sources.archives import decompress_lines
from larder.sources.records import with_json_value
from larder.sources.tables import SourceTables
from larder.workspace import materialize


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's extract status, size, line count and number of invalid records."""
    path = F.col("file_path")
    lines = with_json_value(
        decompress_lines(files.filter(naming.is_extract_input(path)))
    )
    line_counts = lines.groupBy(path, "readable").agg(
        F.count("line_no").alias("lines"),
        F.count_if(variants.is_object(F.col("value"))).alias("records"),
    )
    readable = F.col("readable")
    status = (
        F.when(readable.isNull(), "ignored")
        .when(~readable, "unreadable")
        .when(F.col("lines") == 0, "empty")
        .otherwise("readable")
    )
    sizes = files.select(
        path, F.octet_length("file_bytes").cast("bigint").alias("size_bytes")
    )
    return sizes.join(line_counts, "file_path", "left").select(
        path,
        status.alias("status"),
        "size_bytes",
        F.when(readable, F.col("lines")).alias("total_lines"),
        F.when(readable, F.col("lines") - F.col("records")).alias("bad_lines"),
    )


def audit_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each of the `landing_files` as 'readable', 'empty', 'unreadable' or 'ignored'."""
    return audit_files(SourceTables(spark, data_dir).landing_files)


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Infer each top-level JSON field's type per `source`, with per-type and missing counts."""
    objects = with_json_value(lines).select(
        "source", F.col("value").try_cast("map<string,variant>").alias("members")
    )
    fields = objects.filter(F.col("members").isNotNull()).select(
        "source", F.posexplode_outer("members").alias("place", "field_name", "member")
    )
    per_kind = fields.groupBy(
        "source", "field_name", variants.kind(F.col("member")).alias("kind")
    )
    # Count each object once: on its first field, or on the null row that an empty object produces.
    is_first_field = F.coalesce("place", F.lit(0)) == 0
    counts = per_kind.agg(
        F.count("*").alias("lines"), F.count_if(is_first_field).alias("objects")
    )

    kind = F.col("kind")
    non_null = F.when(kind != "null", kind)
    inferred_type = F.when(
        F.min(non_null) == F.max(non_null), F.min(non_null)
    ).otherwise("string")
    kind_columns = [f"{name}_lines" for name in variants.KINDS]
    per_field = counts.groupBy("source", "field_name").agg(
        inferred_type.alias("inferred_type"),
        F.sum("objects").alias("objects"),
        F.sum("lines").alias("lines"),
        *(
            F.sum(F.when(kind == name, F.col("lines")).otherwise(0)).alias(column)
            for name, column in zip(variants.KINDS, kind_columns)
        ),
    )
    per_field = materialize(per_field, "fields")
    per_source = per_field.groupBy("source").agg(F.sum("objects").alias("all_objects"))
    return (
        skew_safe_join(per_field, per_source, "source")
        .withColumn("missing_lines", F.col("all_objects") - F.col("lines"))
        .filter(F.col("field_name").isNotNull())
        .select("source", "field_name", "inferred_type", "missing_lines", *kind_columns)
    )


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both raw inputs to detect new, missing and mixed-type top-level fields."""
    tables = SourceTables(spark, data_dir)
    reviews = repartition_small_input(tables.review_lines, "line_no").withColumn(
        "source", F.lit("review_lines")
    )
    products = repartition_small_input(tables.product_lines, "line_no").withColumn(
        "source", F.lit("product_lines")
    )
    return profile_json_fields(reviews.unionByName(products))
