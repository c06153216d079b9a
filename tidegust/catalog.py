"""The measure catalog: where each logical measure is stored and how it is displayed."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, astuple, dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType

from tidegust import schemas
from tidegust.runtime import create_local_dataframe

# The catalog specifies which tables and columns to read, so it is configuration rather than
# data. This limit makes it safe to hold in driver memory and to inline in query plans.
MAX_MEASURES = 1_000


@dataclass(frozen=True)
class Measure:
    """A logical measure. ``measure_name`` is its physical name in ``table_name``."""

    measure: str
    ordinal: int
    table_name: str
    series_column: str
    measure_name: str
    value_column: str
    units: str
    title: str
    low_threshold: float
    high_threshold: float
    domain_low: float
    domain_high: float

    @classmethod
    def from_settings(cls, settings: Mapping[str, object]) -> Measure:
        """Build an entry from a mapping. Omit the ordinal to let ``Catalog.with_entry`` set it."""
        field_values = {
            name: value for name, value in settings.items() if value is not None
        }
        field_values.setdefault("ordinal", 0)
        if mismatched_fields := field_values.keys() ^ set(MEASURE_FIELDS):
            raise ValueError(
                f"missing or unknown in the entry: {', '.join(sorted(mismatched_fields))}"
            )
        return cls(**field_values)


MEASURE_FIELDS = tuple(field.name for field in fields(Measure))


class Catalog:
    """A set of measures, iterated in ordinal order and looked up by logical name."""

    def __init__(self, measures: Iterable[Measure]):
        sorted_entries = sorted(
            measures, key=lambda entry: (entry.ordinal, entry.measure)
        )
        self._measures = {entry.measure: entry for entry in sorted_entries}
        if len(self._measures) < len(sorted_entries):
            raise ValueError("a catalog must not name a measure twice")
        if len(sorted_entries) > MAX_MEASURES:
            raise ValueError(
                f"a catalog holds at most {MAX_MEASURES} measures; split it"
            )

    @classmethod
    def from_frame(cls, df: DataFrame) -> Catalog:
        """Load a catalog from a DataFrame. Raise rather than truncate if it is too large."""
        return cls(
            Measure(*row) for row in df.select(*MEASURE_FIELDS).take(MAX_MEASURES + 1)
        )

    def __iter__(self) -> Iterator[Measure]:
        return iter(self._measures.values())

    def __getitem__(self, measure: str) -> Measure:
        if measure not in self._measures:
            raise ValueError(
                f"unknown measure {measure!r}; known are {', '.join(self.names)}"
            )
        return self._measures[measure]

    @property
    def names(self) -> list[str]:
        return list(self._measures)

    @property
    def table_names(self) -> list[str]:
        return sorted({entry.table_name for entry in self})

    def only(self, *measures: str) -> Catalog:
        """Return a catalog of only the given measures. Raise ``ValueError`` if any is unknown."""
        return Catalog(self[measure] for measure in set(measures))

    def without(self, *measures: str) -> Catalog:
        return Catalog(entry for entry in self if entry.measure not in measures)

    def with_entry(self, entry: Measure) -> Catalog:
        """Return a catalog with the entry upserted: appended if new, else at the same ordinal."""
        existing = self._measures.get(entry.measure)
        ordinal = (
            existing.ordinal
            if existing
            else max((measure.ordinal for measure in self), default=0) + 1
        )
        return Catalog([*self.without(entry.measure), replace(entry, ordinal=ordinal)])

    def stored_in(self, *table_names: str) -> Catalog:
        """Return a catalog of the measures stored in the given tables."""
        return Catalog(entry for entry in self if entry.table_name in table_names)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_local_dataframe(
            spark, [astuple(entry) for entry in self], schemas.MEASURE_CATALOG_SCHEMA
        )

    def attach(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Add attributes of each row's ``measure``; they are null for an unknown measure.

        The catalog goes into the plan as one constant map, so the lookup needs no join.
        """
        entries = {entry.measure: asdict(entry) for entry in self}
        catalog_schema = StructType.fromDDL(schemas.MEASURE_CATALOG_SCHEMA)
        lookup_type = MapType(
            StringType(), StructType([catalog_schema[name] for name in attributes])
        )
        entry = F.try_element_at(
            F.from_json(F.lit(json.dumps(entries)), lookup_type), "measure"
        )
        return df.withColumns({name: entry[name] for name in attributes})


# The nine measures of a standard network, each with its storage location, units, title, normal
# band and chart domain.
STANDARD_CATALOG = Catalog(
    [
        Measure(
            "watertemp",
            1,
            "temp_logger",
            "sensorid",
            "tempf",
            "value_double",
            "º",
            "Water Temperature",
            38,
            100,
            0,
            120,
        ),
        Measure(
            "temp",
            2,
            "weather_data",
            "source",
            "temp",
            "value_varchar",
            "º",
            "Outside Temperature",
            38,
            100,
            0,
            120,
        ),
        Measure(
            "wind",
            3,
            "weather_data",
            "source",
            "wind",
            "value_varchar",
            "mph",
            "Wind Speed",
            0,
            50,
            0,
            90,
        ),
        Measure(
            "rain",
            4,
            "weather_data",
            "source",
            "rain",
            "value_varchar",
            "inches",
            "Rainfall",
            0,
            5,
            0,
            15,
        ),
        Measure(
            "waterlight",
            5,
            "temp_logger",
            "sensorid",
            "lumensft2",
            "value_double",
            "lumens ft2",
            "Water Light",
            0,
            800,
            0,
            1000,
        ),
        Measure(
            "watertemprt",
            6,
            "water_quality",
            "sensorid",
            "tempf",
            "value_double",
            "º",
            "Water Temperature (Real-Time)",
            38,
            100,
            0,
            120,
        ),
        Measure(
            "tds",
            7,
            "water_quality",
            "sensorid",
            "tds",
            "value_double",
            "mg/L",
            "Total Dissolved Solids",
            10000,
            40000,
            1000,
            50000,
        ),
        Measure(
            "salinity",
            8,
            "water_quality",
            "sensorid",
            "salinity",
            "value_double",
            "mg/L",
            "Salinity",
            0,
            18000,
            500,
            20000,
        ),
        Measure(
            "ec",
            9,
            "water_quality",
            "sensorid",
            "ec",
            "value_double",
            "us/cm",
            "Conductivity",
            0,
            18000,
            500,
            20000,
        ),
    ]
)
