"""Per-city configuration and fixed rules shared by every job.

A city is described once here (its feed columns, date formats, bounding box, valid
years, grid centre and hotspot count), so adding a third city needs a new
``CitySpec`` and no new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


# Text values that mean "missing" once trimmed, compared ignoring case.
NULL_TOKENS = ("", "nan", "na", "n/a", "null")

# Forum texts that stand for a deleted record.
TOMBSTONES = ("[removed]", "[deleted]")

# Shooting-type recoding for the city-two feed: upper-cased raw value -> clean value.
SHOOTING_TYPES = {
    "NON-SHOOTING": "Non-Shooting",
    "HANDGUN": "Handgun",
    "RIFLE": "Rifle",
    "SHOTGUN": "Shotgun",
    "OTHER FIREARM": "Other Firearm",
    "UNKNOWN FIREARM": "Unknown Firearm",
}

# Categories followed month by month in the trend chart data.
TREND_CATEGORIES = ("Homicide", "Theft", "Assault", "Robbery")

EARTH_RADIUS_KM = 6371.0088
HEX_RESOLUTION = 8
HEX_AREA_KM2_AT_RES8 = 0.74
DENSITY_CELL_DEG = 0.005


@dataclass(frozen=True)
class CitySpec:
    """Everything city-specific about cleaning and placing one police feed."""

    name: str
    table: str
    id_column: str
    date_column: str
    date_formats: tuple[str, ...]
    label_column: str
    min_year: int
    max_year: int
    lat_range: tuple[float, float]
    lon_range: tuple[float, float]
    center: tuple[float, float]
    hotspots: int
    # raw column -> clean column, trimmed with null tokens removed
    text_columns: dict[str, str] = field(default_factory=dict)
    # raw column -> clean column, also collapsing whitespace runs
    spaced_columns: dict[str, str] = field(default_factory=dict)
    # raw column -> clean column, whole numbers as bigint
    integer_columns: dict[str, str] = field(default_factory=dict)
    # raw column -> clean column, true/false as 1/0, else -1
    flag_columns: dict[str, str] = field(default_factory=dict)
    # raw column -> clean column, left-padded to 4 characters
    padded_columns: dict[str, str] = field(default_factory=dict)
    shooting_column: str | None = None
    output_columns: tuple[str, ...] = ()


PARTS = ("year", "month", "day", "hour", "day_of_week")

CHICAGO = CitySpec(
    name="chicago",
    table="chicago_incidents",
    id_column="case_number",
    date_column="occurred_at",
    date_formats=("MM/dd/yyyy hh:mm:ss a",),
    label_column="primary_type",
    min_year=2001,
    max_year=2025,
    lat_range=(41.60, 42.10),
    lon_range=(-87.95, -87.50),
    center=(41.8781, -87.6298),
    hotspots=10,
    text_columns={"fbi_code": "fbi_code"},
    spaced_columns={
        "description": "crime_description",
        "block": "block_address",
        "location_description": "location_description",
    },
    integer_columns={
        "beat": "beat",
        "district": "district",
        "ward": "ward",
        "community_area": "community_area",
    },
    flag_columns={"arrest": "arrest_made", "domestic": "domestic"},
    padded_columns={"iucr": "iucr_code"},
    output_columns=(
        "case_id", "offense_datetime", *PARTS, "crime_category", "crime_type_raw",
        "crime_description", "block_address", "location_description", "beat", "district",
        "ward", "community_area", "latitude", "longitude", "iucr_code", "fbi_code",
        "arrest_made", "domestic",
    ),
)

SEATTLE = CitySpec(
    name="seattle",
    table="seattle_incidents",
    id_column="report_number",
    date_column="offense_date",
    date_formats=("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss"),
    label_column="nibrs_offense_code_description",
    min_year=2008,
    max_year=2025,
    lat_range=(47.30, 47.80),
    lon_range=(-122.55, -122.10),
    center=(47.6062, -122.3321),
    hotspots=7,
    text_columns={
        "beat": "beat",
        "precinct": "precinct",
        "sector": "sector",
        "nibrs_group_ab": "nibrs_group",
        "nibrs_offense_code": "nibrs_code",
    },
    spaced_columns={"block_address": "block_address", "neighborhood": "neighborhood"},
    shooting_column="shooting_type_group",
    output_columns=(
        "case_id", "offense_datetime", *PARTS, "crime_category", "crime_type_raw",
        "block_address", "neighborhood", "beat", "precinct", "sector", "latitude",
        "longitude", "nibrs_group", "nibrs_code", "shooting_type",
    ),
)

CITIES = {c.name: c for c in (CHICAGO, SEATTLE)}
