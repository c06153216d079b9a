"""Load input tables by name using their declared schemas."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidegust.catalog import Catalog
from tidegust.schemas import INPUT_TABLE_SCHEMAS

# Any mapping is accepted, such as ``{"weather_data": spark.table("lake.weather")}``.
Tables = Mapping[str, DataFrame]

_SELF_DESCRIBING_FORMATS = ("parquet", "orc")

# Stored types that the reader can widen to each declared type.
_COMPATIBLE_TYPES = {
    "timestamp": ("timestamp_ntz",),
    "bigint": ("int",),
    "double": ("float",),
}


class TableFolder(dict[str, DataFrame]):
    """Tables stored as ``<folder>/<name>.<format>``, loaded lazily on first access.

    A table may be a single file or a folder of files, optionally partitioned.
    """

    def __init__(
        self, spark: SparkSession, folder: str, file_format: str = "parquet", **options
    ):
        super().__init__()
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.file_format = file_format
        self.options = options

    def __missing__(self, name: str) -> DataFrame:
        declared_schema = INPUT_TABLE_SCHEMAS.get(name)
        if declared_schema and self.file_format in _SELF_DESCRIBING_FORMATS:
            # With a declared schema, a missing column would silently read as nulls.
            require_columns(self._load(name), name, _accepted_types(declared_schema))
        self[name] = self._load(name, declared_schema)
        return self[name]

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.file_format}"

    def schema(self, name: str) -> str:
        """Return the table's declared schema as DDL, falling back to its stored schema."""
        return INPUT_TABLE_SCHEMAS.get(name) or self[name].schema.toDDL()

    def catalog(self) -> Catalog:
        """Load the catalog from the folder's ``measure_catalog`` table."""
        return Catalog.from_frame(self["measure_catalog"])

    def _load(self, name: str, schema: str | None = None) -> DataFrame:
        return self.spark.read.load(
            self.path(name), self.file_format, schema, **self.options
        )


def require_columns(
    df: DataFrame, name: str, accepted_types: Mapping[str, Collection[str]]
) -> None:
    """Raise ``ValueError`` if a required column is missing or has an unexpected type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{column} must be {' or '.join(types)} but is {actual_types.get(column, 'missing')}"
        for column, types in accepted_types.items()
        if actual_types.get(column) not in types
    ]
    if errors:
        raise ValueError(f"table {name}: {'; '.join(errors)}")


def _accepted_types(schema: str) -> dict[str, tuple[str, ...]]:
    declared = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    return {
        name: (dtype, *_COMPATIBLE_TYPES.get(dtype, ()))
        for name, dtype in declared.items()
    }
