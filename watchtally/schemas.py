"""Explicit schemas for all data read from storage. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_LONG = LongType()
_UTC_TIME = TimestampNTZType()


def _make_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


DELIVERED_LINES = StructType(
    _make_fields(value=_TEXT, server=_TEXT, received_at=_UTC_TIME)
)

PLAYS = StructType(
    _make_fields(user_id=_LONG, movie_id=_LONG, duration_minutes=_LONG, played_at=_TEXT)
)

RAW_CATALOG = StructType(
    _make_fields(
        id=_LONG,
        title=_TEXT,
        genres=_TEXT,
        subscription_price=_TEXT,
        release_date=_TEXT,
        country=_TEXT,
    )
)

CATALOG_LINES = StructType(_make_fields(file_name=_TEXT, line_no=_LONG, value=_TEXT))

CATALOG_CHANGES = StructType(
    _make_fields(change_id=_LONG, changed_at=_UTC_TIME, is_deleted=BooleanType())
    + RAW_CATALOG.fields
)

ENRICHED_PLAYS = StructType(
    PLAYS.fields + _make_fields(title=_TEXT, genres=_TEXT, year=_TEXT, country=_TEXT)
)

STORED_PLAYS = StructType(ENRICHED_PLAYS.fields + _make_fields(load_id=_TEXT))

ERASURE_REQUESTS = StructType(_make_fields(user_id=_LONG, requested_at=_UTC_TIME))
