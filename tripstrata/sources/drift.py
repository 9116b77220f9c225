"""Read Parquet files with schema drift.

A single scan cannot read a column stored with two physical types, even if it is cast afterwards. Files are
therefore grouped by the schema in their footers, and each group is scanned separately.
"""

import hashlib
import logging
from collections import defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list
from pyspark.sql.types import StructType

from tripstrata.errors import MissingInput, SchemaConflictError
from tripstrata.operators.stacking import union_all
from tripstrata.session import run_concurrently, runs_in_tasks
from tripstrata.sources import storage
from tripstrata.sources.tables import create_small_dataframe

logger = logging.getLogger(__name__)

FOOTERS_PER_TASK = 64
HADOOP_FOOTER_THREADS = 32

# Each rule maps a set of compatible types to the type they widen to. The first matching rule applies.
TYPE_WIDENING_RULES = (
    ({"tinyint", "smallint", "int"}, "int"),
    ({"tinyint", "smallint", "int", "bigint"}, "bigint"),
    ({"tinyint", "smallint", "int", "bigint", "float", "double"}, "double"),
    ({"timestamp_ntz", "timestamp"}, "timestamp"),
)


@dataclass(frozen=True)
class SchemaGroup:
    """A group of files that share the same schema."""

    schema: StructType
    paths: tuple[str, ...]

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        return spark.read.schema(schema or self.schema).parquet(
            *map(storage.escape_pattern, self.paths)
        )


def group_files_by_schema(
    spark: SparkSession, patterns: Sequence[str], missing_ok: bool = False
) -> list[SchemaGroup]:
    """Group the files that match the glob patterns by their stored schema."""
    paths = storage.list_data_files(spark, patterns)
    if not paths and not missing_ok:
        raise MissingInput(f"no Parquet file matches {', '.join(patterns)}")
    file_groups = _group_files_by_footer(spark, paths)
    schemas = run_concurrently(
        spark,
        lambda files: spark.read.parquet(storage.escape_pattern(files[0])).schema,
        file_groups,
    )
    paths_by_schema = defaultdict(list)
    for schema, files in zip(schemas, file_groups, strict=True):
        paths_by_schema[schema] += files
    groups = [
        SchemaGroup(schema, tuple(sorted(files)))
        for schema, files in paths_by_schema.items()
    ]
    return sorted(groups, key=lambda group: group.paths)


def _group_files_by_footer(spark: SparkSession, paths: list[str]) -> list[list[str]]:
    """Group files by footer schema in one distributed job, collecting one row of file indices per schema.

    Python tasks cannot use Hadoop connectors or credentials, so stores that require them are read on the driver.
    """
    if len(paths) < 2:
        return [paths] if paths else []
    sample_path_by_store = {urlsplit(path)[:2]: path for path in paths}
    if not all(map(_is_arrow_accessible, sample_path_by_store.values())):
        return _group_files_via_hadoop(spark, paths)
    files_df = create_small_dataframe(
        spark, enumerate(paths), "number int, path string"
    ).coalesce(1 + len(paths) // FOOTERS_PER_TASK)
    by_digest = files_df.mapInArrow(_hash_footers, "number int, digest string").groupBy(
        "digest"
    )
    return [
        [paths[index] for index in sorted(row[1])]
        for row in by_digest.agg(collect_list("number")).collect()
    ]


@runs_in_tasks
def _hash_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [_hash_footer(path) for path in batch["path"].to_pylist()]
        yield pa.record_batch(
            {"number": batch["number"], "digest": pa.array(digests, pa.string())}
        )


def _hash_footer(path: str) -> str:
    """Return a hash of the file's schema. An inaccessible or non-Parquet file fails the job."""
    file_system, location = _resolve_arrow_path(path)
    return hashlib.sha256(
        pq.read_schema(location, filesystem=file_system).remove_metadata().serialize()
    ).hexdigest()


def _resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


def _is_arrow_accessible(path: str) -> bool:
    try:
        file_system, location = _resolve_arrow_path(path)
        file_system.open_input_file(location).close()
    except (OSError, pa.ArrowException) as error:
        logger.warning(
            "PyArrow cannot open %s (%s); footers are read through Hadoop, not in tasks",
            path,
            error,
        )
        return False
    return True


def _group_files_via_hadoop(spark: SparkSession, paths: list[str]) -> list[list[str]]:
    """Group files by schema, reading footers concurrently with the session's Hadoop config. Unreadable files raise."""
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    metadata_filter = getattr(
        spark._jvm, "org.apache.parquet.format.converter.ParquetMetadataConverter"
    ).SKIP_ROW_GROUPS
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

    def read_footer_schema(path: str) -> str:
        footer = reader.readFooter(
            hadoop_conf, storage.locate(spark, path)[1], metadata_filter
        )
        return footer.getFileMetaData().getSchema().toString()

    paths_by_schema = defaultdict(list)
    with ThreadPoolExecutor(HADOOP_FOOTER_THREADS) as pool:
        for path, schema in zip(
            paths, pool.map(read_footer_schema, paths), strict=True
        ):
            paths_by_schema[schema].append(path)
    return list(paths_by_schema.values())


def merge_schemas(groups: Sequence[SchemaGroup]) -> dict[str, str]:
    """Map every column across the groups to a common type wide enough for all its values.

    Names match case-insensitively, as in Spark. The group with the most columns determines column order and casing.
    """
    canonical_names = {}
    sample_files = defaultdict(dict)
    for group in sorted(
        groups, key=lambda group: (-len(group.schema), group.schema.names)
    ):
        for field in group.schema:
            name = canonical_names.setdefault(field.name.lower(), field.name)
            sample_files[name].setdefault(field.dataType.simpleString(), group.paths[0])
    return {
        name: _resolve_common_type(name, file_by_type)
        for name, file_by_type in sample_files.items()
    }


def _resolve_common_type(column: str, file_by_type: dict[str, str]) -> str:
    types = set(file_by_type) - {"void"} or {"void"}
    if len(types) == 1:
        return types.pop()
    for compatible_types, target_type in TYPE_WIDENING_RULES:
        if types <= compatible_types:
            return target_type
    conflicts = " and as ".join(
        f"{name} in {file_by_type[name]}" for name in sorted(types)
    )
    raise SchemaConflictError(
        f"the types of column {column} cannot be reconciled: it is stored as {conflicts}"
    )


def read_with_merged_schema(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Union all matching files by column name, widening types and filling missing columns with null."""
    groups = group_files_by_schema(spark, patterns)
    column_types = merge_schemas(groups)
    return union_all(
        group.read(spark).selectExpr(
            [
                _widen_column_sql(group.schema, name, data_type)
                for name, data_type in column_types.items()
            ]
        )
        for group in groups
    )


def _widen_column_sql(schema: StructType, name: str, data_type: str) -> str:
    source_expr = next(
        (
            _quote_identifier(field)
            for field in schema.names
            if field.lower() == name.lower()
        ),
        "NULL",
    )
    return f"cast({source_expr} AS {data_type}) AS {_quote_identifier(name)}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
