"""Readers for JSON Lines post dumps, plain or gzip-compressed, that may have malformed lines.

Lines are read as text and parsed with ``from_json``. Spark's JSON reader does not detect
corrupt records the way cleaning requires: it flags a valid post with one type mismatch, and
accepts a line with trailing content after an object.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    expr,
    from_json,
    get,
    lit,
    replace,
    substring_index,
    unhex,
    url_decode,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from postlytics.functions.posts import ENGAGEMENT_COLUMNS
from postlytics.operators.selection import compute_once
from postlytics.sources.filesystem import FileInfo, Folder, escape_glob
from postlytics.sources.schemas import POST, TEXT, has_field, narrow, record

DUMP_EXTENSIONS = (".json", ".jsonl", ".json.gz", ".jsonl.gz")

LARGE_GZIP_BYTES = 4 << 20
LINES_PER_BLOCK = 20_000
_GZIP_COMPRESSION_RATIO = 8
_FILE_SIZE_UPPER_BOUND = 1 << 40

_END_SENTINEL = "postlytics_end_of_line"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def is_dump(name: str) -> bool:
    """Return whether ``name``, relative to the landing directory, is a top-level dump file."""
    return "/" not in name and name.lower().endswith(DUMP_EXTENSIONS)


def list_dumps(spark: SparkSession, landing_dir: str) -> list[FileInfo]:
    return [file for file in Folder(spark, landing_dir).files() if is_dump(file.name)]


def read_lines(
    spark: SparkSession, input_dir: str, files: Sequence[FileInfo] | None = None
) -> DataFrame:
    """Read ``files`` (default: all dumps in ``input_dir``) as ``file_name, collected_at, line``.

    ``collected_at`` is the file's modification time. Unlike plain files, gzip files are not
    splittable. If one is large enough to become a straggler, its task only decompresses it,
    and its lines are repartitioned in blocks to parallelize the far more expensive parsing.
    """
    files = list_dumps(spark, input_dir) if files is None else files
    parallelism = spark.sparkContext.defaultParallelism
    size_threshold = max(
        LARGE_GZIP_BYTES,
        2
        * sum(map(_estimate_uncompressed_size, files))
        // (parallelism * _GZIP_COMPRESSION_RATIO),
    )
    stragglers = {
        file for file in files if _is_gzip(file.name) and file.size > size_threshold
    }
    lines_df = _read_files_by_name(
        spark, input_dir, [file.name for file in files if file not in stragglers]
    )
    if not stragglers:
        return lines_df
    decompressed_df = _read_files_by_name(
        spark, input_dir, sorted(file.name for file in stragglers)
    )
    num_partitions = max(
        parallelism, sum(file.size for file in stragglers) // LARGE_GZIP_BYTES
    )
    block_id = expr(f"monotonically_increasing_id() DIV {LINES_PER_BLOCK}")
    repartitioned_df = decompressed_df.withColumn("block", block_id).repartition(
        num_partitions, "file_name", "block"
    )
    return lines_df.union(repartitioned_df.drop("block"))


def _is_gzip(name: str) -> bool:
    return name.lower().endswith(".gz")


def _estimate_uncompressed_size(file: FileInfo) -> int:
    return file.size * _GZIP_COMPRESSION_RATIO if _is_gzip(file.name) else file.size


def _read_files_by_name(
    spark: SparkSession, input_dir: str, names: list[str]
) -> DataFrame:
    paths_by_depth = defaultdict(list, {1: []})
    hidden_names = []
    for name in names:
        if name.rpartition("/")[2].startswith(("_", ".")):
            hidden_names.append(name)
        else:
            paths_by_depth[name.count("/") + 1].append(f"{input_dir}/{name}")
    dfs = [
        _read(spark, paths, _input_path_suffix(depth))
        for depth, paths in paths_by_depth.items()
    ]
    if hidden_names:
        dfs.append(_read_hidden_files(spark, input_dir, hidden_names))
    return reduce(DataFrame.union, dfs)


def _read(
    spark: SparkSession, paths: list[str], file_name: Column, **options: str
) -> DataFrame:
    return (
        spark.read.options(**options)
        .text([escape_glob(path) for path in paths])
        .select(
            file_name.alias("file_name"),
            col("_metadata.file_modification_time").alias("collected_at"),
            col("value").alias("line"),
        )
    )


def _read_hidden_files(
    spark: SparkSession, input_dir: str, names: list[str]
) -> DataFrame:
    """Read files through ViewFs aliases, since Spark skips names starting with ``_`` or ``.``.

    The mount table exists only in this read's options. Executors read the files in place.
    """
    folder = Folder(spark, input_dir)
    mount_table = f"dumps{uuid.uuid4().hex}"
    aliases = {
        f"/{name.encode().hex()}{'.gz' if _is_gzip(name) else ''}": name
        for name in names
    }
    mount_options = {
        f"fs.viewfs.mounttable.{mount_table}.link.{alias}": folder.uri(name)
        for alias, name in aliases.items()
    }
    original_name = unhex(substring_index(_input_path_suffix(1), ".", 1)).cast("string")
    return _read(
        spark,
        [f"viewfs://{mount_table}{alias}" for alias in aliases],
        original_name,
        **mount_options,
    )


def _input_path_suffix(depth: int) -> Column:
    """Return the last ``depth`` segments of the input path, decoding Spark's percent-encoding."""
    encoded = substring_index("_metadata.file_path", "/", -depth)
    return url_decode(replace(encoded, lit("+"), lit("%2B")))


def read_first_valid_lines(
    spark: SparkSession, input_dir: str, files: Sequence[FileInfo]
) -> DataFrame:
    """Read each file in its own task, stopping at the first line that is a single JSON object."""
    session = spark.newSession()
    for setting in ("maxPartitionBytes", "openCostInBytes"):
        session.conf.set(f"spark.sql.files.{setting}", _FILE_SIZE_UPPER_BOUND)
    session.conf.set("spark.sql.files.maxPartitionNum", len(files) + 1)
    valid_df = validate_lines(
        _read_files_by_name(session, input_dir, [file.name for file in files])
    ).filter("good")
    # The API has no per-partition limit, so extract the LocalLimit under the plan's GlobalLimit.
    local_limit_plan = (
        valid_df.drop("good").limit(1)._jdf.queryExecution().analyzed().child()
    )
    dataset_class = getattr(session._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(session._jsparkSession, local_limit_plan), session
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Drop blank lines and add the parsed ``post`` and ``good``, true for a single JSON object.

    Each line is parsed as the first element of an array, followed by a sentinel. The sentinel
    is the second element only if the line contains exactly one complete JSON value.
    Lines flagged as corrupt are reparsed with an empty schema, so validity never depends
    on ``schema``.
    """
    parsed = col("parsed")
    is_valid = when(
        parsed["unparsed"].isNull(), _is_single_json_object(parsed)
    ).otherwise(exists(array(_parse_with_sentinel(record())), _is_single_json_object))
    post = _cast_counters(get("parsed.items", 0), schema)
    non_blank_df = lines_df.filter(col("line").rlike(r"[^ \t]"))
    return (
        compute_once(
            non_blank_df, "parsed", _parse_with_sentinel(_with_string_counters(schema))
        )
        .withColumns({"good": is_valid, "post": post})
        .drop("parsed")
    )


def _parse_with_sentinel(schema: StructType) -> Column:
    element_schema = StructType([*schema, *record(**{_END_SENTINEL: TEXT})])
    wrapped_json = concat(
        lit('{"items":['), "line", lit(f',{{"{_END_SENTINEL}":""}}]}}')
    )
    return from_json(
        wrapped_json,
        record(items=ArrayType(element_schema), unparsed=TEXT),
        _STRICT_JSON_OPTIONS,
    )


def _is_single_json_object(parsed: Column) -> Column:
    post = get(parsed["items"], 0)
    sentinel = get(parsed["items"], 1)[_END_SENTINEL]
    return parsed["unparsed"].isNull() & post.isNotNull() & sentinel.isNotNull()


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines and add the ``good`` flag, without the cost of building post structs."""
    return parse_lines(lines_df, record()).drop("post")


def parse_valid_posts(lines_df: DataFrame, schema: StructType = POST) -> DataFrame:
    """Parse each valid line into a post using ``schema``, passing through the other columns.

    The parser skips fields outside ``schema``, so a narrow schema reads faster. A schema
    field replaces any input column of the same name.
    """
    passthrough_cols = [
        name for name in lines_df.columns if name not in ("line", *schema.names)
    ]
    post_fields = [f"post.`{name}`" for name in schema.names]
    return (
        parse_lines(lines_df, schema)
        .filter("good")
        .selectExpr(*post_fields, *passthrough_cols)
    )


def read_posts(
    spark: SparkSession,
    input_dir: str,
    schema: StructType = POST,
    files: Sequence[FileInfo] | None = None,
) -> DataFrame:
    """Read captured posts from ``files`` (default: all dumps in ``input_dir``)."""
    return parse_valid_posts(read_lines(spark, input_dir, files), schema)


def _with_string_counters(schema: StructType) -> StructType:
    """Retype counters as strings, which accept any JSON value, since some collectors quote them."""
    fields = {field.name: field.dataType for field in schema}
    for name, data_type in fields.items():
        if name in ENGAGEMENT_COLUMNS:
            fields[name] = TEXT
        elif name == "retweeted_status":
            fields[name] = _with_string_counters(data_type)
    return record(**fields)


def _cast_counters(post: Column, schema: StructType) -> Column:
    """Cast integer or digit-string counters to long. Other values, like ``"100+"``, become null."""
    typed_post = post
    for path in (
        *ENGAGEMENT_COLUMNS,
        *(f"retweeted_status.{name}" for name in ENGAGEMENT_COLUMNS),
    ):
        if has_field(schema, path):
            raw_value = reduce(getitem, path.split("."), post)
            # -5 and "-5" are identical once read as strings, so reparse those rare lines.
            reparsed_value = reduce(
                getitem, path.split("."), from_json("line", narrow(POST, [path]))
            )
            counter = when(raw_value.rlike(r"\A[0-9]+\z"), raw_value.try_cast("long"))
            typed_post = typed_post.withField(
                path, counter.when(raw_value.startswith("-"), reparsed_value)
            )
    return typed_post
