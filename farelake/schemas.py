"""Explicit schemas, column names and catalog comments for the trip tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP_LTZ = TimestampType()

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
LOADED_AT = "_ingestion_timestamp"

# Trips have no ID, so corrections match on a composite key of vendor, pickup and dropoff time.
TRIP_KEY = ("VendorID", PICKUP, DROPOFF)
# Deterministic sort order for silver: earliest trips first, with no ties.
TRIP_ORDER = (PICKUP, DROPOFF, "VendorID", "passenger_count", "total_amount")
ROUTE = ("PULocationID", "DOLocationID")

# Partition columns: file month in bronze, pickup month in silver, and folder month in a delivery.
FILE_MONTH = ("_year", "_month")
TRIP_MONTH = ("trip_year", "trip_month")
DELIVERY_MONTH = ("file_year", "file_month")
DELIVERY_COLUMNS = ("file_path", *DELIVERY_MONTH)
# Frequently corrected silver tables are also partitioned by week of the month.
TRIP_WEEK = (*TRIP_MONTH, "trip_week")

# Charges that should sum to a trip's total amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Trip file columns, with the names and types used in bronze.
SOURCE = _build_schema(
    VendorID=LONG,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=DOUBLE,
    trip_distance=DOUBLE,
    RatecodeID=DOUBLE,
    store_and_fwd_flag=STRING,
    PULocationID=LONG,
    DOLocationID=LONG,
    payment_type=LONG,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
)


def _derive_schema(base: StructType, **overrides: DataType | None) -> StructType:
    """Return ``base`` with columns retyped or added, dropping those set to None."""
    columns = {field.name: field.dataType for field in base} | overrides
    return _build_schema(
        **{name: data_type for name, data_type in columns.items() if data_type}
    )


# Later schema versions of the submitted trip files. Batch loads infer the schema from the files,
# but a stream needs an explicit schema before the first file arrives.
NARROW_LAYOUT = _derive_schema(
    SOURCE,
    VendorID=INT,
    passenger_count=LONG,
    RatecodeID=LONG,
    PULocationID=INT,
    DOLocationID=INT,
    airport_fee=None,
    Airport_fee=DOUBLE,
)
EXTENDED_LAYOUT = _derive_schema(
    NARROW_LAYOUT,
    tpep_pickup_datetime=TIMESTAMP_LTZ,
    tpep_dropoff_datetime=TIMESTAMP_LTZ,
    payment_type=INT,
    Airport_fee=None,
    booking_fee=DOUBLE,
)

# Lineage columns of a delivery: each row's source file and month partition.
ORIGIN = _build_schema(file_path=STRING, file_year=INT, file_month=INT)

# The source columns plus those added in later schema versions.
EXTENDED_SOURCE = StructType([*SOURCE, *_build_schema(booking_fee=DOUBLE)])

AUDIT = _build_schema(
    _source_file=STRING, _ingestion_timestamp=TIMESTAMP_NTZ, _year=INT, _month=INT
)

BRONZE = StructType([*SOURCE, *AUDIT])

# The five columns required in every delivery, with the types used in silver.
REQUIRED = _build_schema(
    VendorID=INT,
    passenger_count=INT,
    total_amount=DOUBLE,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
)

SILVER = StructType(
    [*REQUIRED, *_build_schema(trip_year=INT, trip_month=INT, trip_hour=INT)]
)

CORRECTIONS = _build_schema(
    correction_id=LONG,
    issued_at=TIMESTAMP_NTZ,
    VendorID=LONG,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=DOUBLE,
    total_amount=DOUBLE,
    note=STRING,
)

FETCH_ATTEMPTS = _build_schema(
    attempt_id=LONG,
    file_path=STRING,
    file_year=INT,
    file_month=INT,
    started_at=TIMESTAMP_NTZ,
    finished_at=TIMESTAMP_NTZ,
    http_status=INT,
    expected_bytes=LONG,
    written_bytes=LONG,
    declared_rows=LONG,
    error_text=STRING,
)

# A mirror of the source: every version of each listed file, and the first fetch run that receives it.
SOURCE_FILES = _build_schema(
    version_id=LONG,
    url=STRING,
    file_year=INT,
    file_month=INT,
    from_run=INT,
    expected_bytes=LONG,
    content=BinaryType(),
)

ZONES = _build_schema(
    location_id=LONG, district=STRING, zone_name=STRING, service_area=STRING
)

# A column has the same meaning in every table, so comments are keyed by column name only.
COLUMN_COMMENTS = {
    "VendorID": "Provider of the taxi meter; may be null",
    "tpep_pickup_datetime": "Wall-clock time at which the meter was switched on",
    "tpep_dropoff_datetime": "Wall-clock time at which the meter was switched off",
    "passenger_count": "Number of passengers in the cab",
    "trip_distance": "Metered distance in miles",
    "RatecodeID": "Tariff: 1 standard, 2 airport flat fare, 3 to 5 special, 99 unknown",
    "store_and_fwd_flag": "Y if the record was kept in the cab and sent late, else N",
    "PULocationID": "Zone of the pickup",
    "DOLocationID": "Zone of the dropoff",
    "payment_type": "Payment: 1 card, 2 cash, 3 no charge, 4 dispute, 0 unknown",
    "fare_amount": "Metered fare for time and distance",
    "extra": "Night and rush-hour extras",
    "mta_tax": "Transit tax",
    "tip_amount": "Tip paid by card; cash tips are not recorded",
    "tolls_amount": "Tolls paid on the way",
    "improvement_surcharge": "Improvement surcharge",
    "total_amount": "Total amount charged for the trip",
    "congestion_surcharge": "Congestion surcharge",
    "airport_fee": "Fee for a pickup at an airport",
    "booking_fee": "Fee for a booked trip; null in layouts that predate it",
    "_source_file": "Path of the landing file that held the row",
    "_ingestion_timestamp": "UTC time of the load that brought the row",
    "_year": "Year of the file's month folder",
    "_month": "Month of the file's month folder; not always the pickup's",
    "trip_year": "Year of the pickup",
    "trip_month": "Month of the pickup, 1 to 12",
    "trip_week": "Week of the pickup's month, 1 to 5; the first has the days 1 to 7",
    "trip_hour": "Hour of day of the pickup, 0 to 23",
    "correction_id": "Correction that set the row's values; null if none did",
    "issued_at": "Time at which the correction was issued",
    "reason": "First cleaning rule that the row fails",
    "media_total_amount": "Mean total amount per trip, rounded to cents",
    "media_passenger_count": "Mean number of passengers per trip, rounded to two decimals",
    "qtd_corridas": "Number of trips behind the mean",
    "trips": "Number of trips",
    "passengers": "Sum of the trips' passenger counts",
    "revenue": "Sum of the trips' total amounts",
    "avg_total_amount": "Mean total amount per trip",
    "avg_passenger_count": "Mean number of passengers per trip",
    "district": "District of the pickup zone; null if unknown",
    "zone_name": "Name of the pickup zone; null if unknown",
}


def with_comments(schema: StructType) -> StructType:
    """Return ``schema`` with all columns nullable and comments attached to known columns."""
    return StructType(
        [
            StructField(field.name, field.dataType, metadata=_comment_metadata(field))
            for field in schema
        ]
    )


def _comment_metadata(field: StructField) -> dict[str, str]:
    comment = field.metadata.get("comment") or COLUMN_COMMENTS.get(field.name)
    return {"comment": comment} if comment else {}
