"""Track added, removed and retyped columns across a service's monthly files, reading only Parquet footers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from tripstrata.sources import monthly
from tripstrata.sources.drift import group_files_by_schema
from tripstrata.sources.feeds import Feed
from tripstrata.sources.tables import create_small_dataframe


def get_column_history(
    spark: SparkSession, raw_dirs: list[str], feed: Feed
) -> DataFrame:
    """Return the file count, first and last file month, and ``status`` for each column and data type.

    The status is ``type_changed`` if the column has multiple types, ``partial`` if it has one type but is missing from
    some files, and ``stable`` otherwise. A monthly file stored as a directory of part files counts once.
    """
    groups = group_files_by_schema(
        spark,
        [monthly.file_pattern(raw_dir, feed) for raw_dir in raw_dirs],
        missing_ok=True,
    )
    file_schemas = [
        (file, [(field.name, field.dataType.simpleString()) for field in group.schema])
        for group in groups
        for file in {monthly.get_monthly_file_path(path) for path in group.paths}
    ]
    total_files = len({file for file, _ in file_schemas})
    schemas_df = create_small_dataframe(
        spark,
        file_schemas,
        "file string, columns array<struct<column_name string, data_type string>>",
    )
    history_df = (
        schemas_df.selectExpr("file", monthly.file_month_sql("file"), "inline(columns)")
        .groupBy("column_name", "data_type")
        .agg(
            count_distinct("file").cast("int").alias("files"),
            F.min("file_month").alias("first_file"),
            F.max("file_month").alias("last_file"),
        )
    )
    status = (
        when(count("*").over(Window.partitionBy("column_name")) > 1, "type_changed")
        .when(col("files") < total_files, "partial")
        .otherwise("stable")
    )
    return history_df.withColumn("status", status)
