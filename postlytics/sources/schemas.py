"""Explicit schemas. Nothing is inferred, so fields missing from a file are read as null."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The raw post payload delivered by the platform.
POST = record(
    id=LONG,
    id_str=TEXT,
    created_at=TEXT,
    text=TEXT,
    truncated=BOOLEAN,
    display_text_range=ArrayType(LONG),
    source=TEXT,
    lang=TEXT,
    favorite_count=LONG,
    retweet_count=LONG,
    favorited=BOOLEAN,
    retweeted=BOOLEAN,
    possibly_sensitive=BOOLEAN,
    contributors=ArrayType(LONG),
    in_reply_to_status_id=LONG,
    in_reply_to_status_id_str=TEXT,
    in_reply_to_user_id=LONG,
    in_reply_to_user_id_str=TEXT,
    quoted_status_id=LONG,
    quoted_status_id_str=TEXT,
    quoted_status=record(id=LONG, created_at=TEXT, text=TEXT),
    extended_tweet=record(full_text=TEXT),
    extended_entities=record(
        media=ArrayType(record(id=LONG, type=TEXT, media_url=TEXT))
    ),
    user=record(
        id=LONG,
        name=TEXT,
        screen_name=TEXT,
        location=TEXT,
        description=TEXT,
        verified=BOOLEAN,
        created_at=TEXT,
        followers_count=LONG,
        friends_count=LONG,
        time_zone=TEXT,
    ),
    retweeted_status=record(
        created_at=TEXT,
        favorite_count=LONG,
        retweet_count=LONG,
        id=LONG,
        geo=TEXT,
        filter_level=TEXT,
        full_text=TEXT,
        text=TEXT,
        truncated=BOOLEAN,
        source=TEXT,
        lang=TEXT,
        user=record(id=LONG, screen_name=TEXT),
    ),
    entities=record(
        user_mentions=ArrayType(
            record(id=LONG, name=TEXT, screen_name=TEXT, indices=ArrayType(LONG))
        ),
        hashtags=ArrayType(record(text=TEXT, indices=ArrayType(LONG))),
        symbols=ArrayType(record(text=TEXT)),
        urls=ArrayType(record(url=TEXT)),
    ),
    place=record(full_name=TEXT, name=TEXT, place_type=TEXT),
)

COLLECTED = record(collected_at=TIMESTAMP)

# A snapshot of a post taken by the collector, with its source file and collection time.
CAPTURE = StructType([*POST, *record(file_name=TEXT), *COLLECTED])

SCORE_REQUEST = record(
    request_id=LONG,
    received_at=TIMESTAMP,
    text_full=TEXT,
    hashtags_arr=ArrayType(TEXT),
    mentions_count=DOUBLE,
    is_rt=DOUBLE,
    verified=DOUBLE,
    hour_of_day=DOUBLE,
)


class MissingColumnsError(ValueError):
    """Raised when the input is missing required ``columns``."""

    def __init__(self, columns: list[str]):
        super().__init__(f"These required columns are missing: {', '.join(columns)}")
        self.columns = columns


def require_columns(available: Collection[str], required: Iterable[str]) -> None:
    if missing := [name for name in required if name not in available]:
        raise MissingColumnsError(missing)


def has_field(schema: DataType, path: str) -> bool:
    """Return whether a dotted path such as ``user.id`` exists, traversing structs only."""
    for name in path.split("."):
        if not isinstance(schema, StructType) or name not in schema.names:
            return False
        schema = schema[name].dataType
    return True


def narrow(schema: StructType, paths: Iterable[str]) -> StructType:
    """Prune ``schema`` to the dotted ``paths`` that exist, in the order given.

    Paths traverse array elements. Structs with no remaining fields are dropped.
    """
    subpaths_by_field: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths_by_field.setdefault(name, []).append(subpath)
    pruned_types = {
        name: _prune_type(schema[name].dataType, subpaths)
        for name, subpaths in subpaths_by_field.items()
        if name in schema.names
    }
    return record(
        **{
            name: data_type
            for name, data_type in pruned_types.items()
            if data_type is not None
        }
    )


def _prune_type(data_type: DataType, paths: list[str]) -> DataType | None:
    if "" in paths:
        return data_type
    if isinstance(data_type, ArrayType):
        element_type = _prune_type(data_type.elementType, paths)
        return None if element_type is None else ArrayType(element_type)
    if isinstance(data_type, StructType):
        return narrow(data_type, paths) or None
    return None


def build_string_schema(paths: Iterable[str]) -> StructType:
    """Build a schema with a string field at each dotted path, which accepts any JSON type."""
    schema = record()
    for path in paths:
        data_type: DataType = TEXT
        for name in reversed(path.split(".")):
            data_type = record(**{name: data_type})
        schema = merge_schemas(schema, data_type)
    return schema


def merge_schemas(schema: StructType, required: StructType) -> StructType:
    """Recursively add the fields of ``required`` that are missing from ``schema``."""
    fields = {field.name: field.dataType for field in schema}
    for field in required:
        fields[field.name] = _merge_types(
            fields.get(field.name, field.dataType), field.dataType
        )
    return record(**fields)


def _merge_types(data_type: DataType, required: DataType) -> DataType:
    if isinstance(data_type, StructType) and isinstance(required, StructType):
        return merge_schemas(data_type, required)
    if isinstance(data_type, ArrayType) and isinstance(required, ArrayType):
        return ArrayType(_merge_types(data_type.elementType, required.elementType))
    return data_type
