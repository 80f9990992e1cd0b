"""Reading the profile snapshots, the catalog and the control tables."""

from __future__ import annotations

from dataclasses import dataclass, field
from numbers import Number

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from segmint.settings import CATALOG_TABLES


@dataclass(frozen=True)
class FolderSource:
    """Tables stored as ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


@dataclass(frozen=True)
class JdbcSource:
    """Tables of one database reached over JDBC.

    ``prefix`` is put in front of every table name (for example a schema such
    as ``dbo.``); ``properties`` carries user, password and driver.

    A table is read by one task unless ``keys`` names a number, date or
    timestamp column of it.  Then tasks read ranges of that column side by
    side, one for about every ``rows_per_task`` rows and at most ``max_tasks``,
    which bounds the connections to the database.  Rows without a key belong
    to the first range.  An indexed column with evenly spread values serves
    best.  ``quote`` is what the database puts around column names.
    """

    spark: SparkSession
    url: str
    prefix: str = ""
    properties: dict[str, str] = field(default_factory=dict)
    keys: dict[str, str] = field(default_factory=dict)
    rows_per_task: int = 500_000
    max_tasks: int = 64
    quote: str = '"'

    def read(self, name: str) -> DataFrame:
        table = f"{self.prefix}{name}"
        reader = self.spark.read.format("jdbc").options(**self.properties).option("url", self.url)
        return reader.options(**self.ranges(table, self.keys.get(name))).option("dbtable", table).load()

    def ranges(self, table: str, key: str | None) -> dict[str, str]:
        """Reader options that split a table by its key; none for a table that one task can read."""
        if key is None:
            return {}
        column = f"{self.quote}{key}{self.quote}"
        bounds = f"(SELECT MIN({column}) AS low, MAX({column}) AS high, COUNT(*) AS n FROM {table}) bounds"
        low, high, rows = self.spark.read.jdbc(self.url, bounds, properties=dict(self.properties)).first()
        tasks = min(self.max_tasks, -(-int(rows) // self.rows_per_task))
        if tasks < 2 or low == high:
            return {}
        low, high = (str(int(bound) if isinstance(bound, Number) else bound) for bound in (low, high))
        return {"partitionColumn": key, "lowerBound": low, "upperBound": high, "numPartitions": str(tasks)}


def load_catalog(source, drop_id: bool = True, names: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """The five catalog tables of an environment, by role, with the surrogate ``id`` dropped."""
    names = names or CATALOG_TABLES
    tables = {}
    for role, table in names.items():
        df = source.read(table)
        tables[role] = df.drop("id") if drop_id else df
    return tables


class SnapshotSchemaError(ValueError):
    """An input table lacks a required column or has it with another type."""

    def __init__(self, column: str, reason: str, table: str = "profile snapshot"):
        super().__init__(f"{table} column {column!r}: {reason}")
        self.column = column
        self.reason = reason
        self.table = table


_SCALAR_TYPES = (
    T.BooleanType,
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
    T.StringType,
    T.DateType,
    T.TimestampType,
    T.TimestampNTZType,
)

# Columns every profile snapshot must have; ``None`` accepts any scalar type.
PROFILE_COLUMNS: dict[str, T.DataType | None] = {
    "tpid": T.IntegerType(),
    "eapid": T.IntegerType(),
    "locale": T.StringType(),
    "email_address": T.StringType(),
    "test_keys": None,
    "mer_status": T.IntegerType(),
    "e_member_tier_id": T.IntegerType(),
}

LOYALTY_PROFILE_COLUMNS: dict[str, T.DataType | None] = {
    k: v for k, v in PROFILE_COLUMNS.items() if k != "mer_status"
}


def check_profile_schema(schema: T.StructType, required: dict[str, T.DataType | None] = PROFILE_COLUMNS,
                         table: str = "profile snapshot") -> None:
    """Raise :class:`SnapshotSchemaError` naming the first missing or mistyped column."""
    fields = {f.name.lower(): f for f in schema.fields}
    for name, wanted in required.items():
        found = fields.get(name.lower())
        if found is None:
            raise SnapshotSchemaError(name, "missing", table)
        if wanted is None:
            if not isinstance(found.dataType, _SCALAR_TYPES):
                raise SnapshotSchemaError(
                    name, f"expected a scalar type, found {found.dataType.simpleString()}", table
                )
        elif found.dataType != wanted:
            raise SnapshotSchemaError(
                name, f"expected {wanted.simpleString()}, found {found.dataType.simpleString()}", table
            )


def read_snapshot(spark: SparkSession, path: str, required: dict[str, T.DataType | None] | None = None) -> DataFrame:
    """Read a profile snapshot and check its schema before any other work."""
    df = spark.read.parquet(path)
    if required is not None:
        check_profile_schema(df.schema, required)
    return df


# Columns the rule catalog must have for classification and evaluation.
RULE_COLUMNS: dict[str, T.DataType | None] = {
    "id": T.IntegerType(),
    "tpid": T.IntegerType(),
    "eapid": T.IntegerType(),
    "segment_type_id": T.IntegerType(),
    "segment_criteria": T.StringType(),
    "segment_deleted_flag": T.IntegerType(),
}


def read_profiles(source, name: str = "profiles") -> DataFrame:
    """The marketing snapshot of a source, its required columns checked first."""
    df = source.read(name)
    check_profile_schema(df.schema, PROFILE_COLUMNS)
    return df


def read_loyalty_profiles(source, name: str = "loyalty_profiles") -> DataFrame:
    """The loyalty snapshot of a source, its required columns checked first."""
    df = source.read(name)
    check_profile_schema(df.schema, LOYALTY_PROFILE_COLUMNS, "loyalty snapshot")
    return df


def read_rules(source, name: str = "segment_definitions") -> DataFrame:
    """The rule catalog of a source, its required columns checked first."""
    df = source.read(name)
    check_profile_schema(df.schema, RULE_COLUMNS, "rule catalog")
    return df
