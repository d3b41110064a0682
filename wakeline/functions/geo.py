"""Map projection, distances, angles and spatial grid indexing."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr

EARTH_RADIUS = 6371000
NAUTICAL_MILE = 1852

CELLS_PER_DEGREE = 10
CELL_COLUMNS = ("cell_lat", "cell_lon")
_MIN_CELL_ROW = -90 * CELLS_PER_DEGREE
_MIN_CELL_COLUMN = -180 * CELLS_PER_DEGREE
# The row stride exceeds the grid width, so the last cell of a row and the first of the next never get consecutive IDs.
CELL_IDS_PER_ROW = 400 * CELLS_PER_DEGREE
NUM_CELL_IDS = 180 * CELLS_PER_DEGREE * CELL_IDS_PER_ROW


@dataclass(frozen=True)
class Mercator:
    """Ellipsoidal Mercator projection from degrees to metres. The semi-axes default to WGS 84."""

    semi_major: float = 6378137.0
    semi_minor: float = 6356752.3142
    true_scale_lat: float = 0.0
    central_lon: float = 0.0

    @property
    def eccentricity(self) -> float:
        return math.sqrt(1 - (self.semi_minor / self.semi_major) ** 2)

    @property
    def radius(self) -> float:
        """Radius of the parallel at the latitude of true scale, in metres per radian."""
        lat_radians = math.radians(self.true_scale_lat)
        return (
            self.semi_major
            * math.cos(lat_radians)
            / math.sqrt(1 - (self.eccentricity * math.sin(lat_radians)) ** 2)
        )

    def x(self, lon: str = "lon") -> Column:
        """Return the easting, or null for a non-finite longitude. Longitude is not wrapped."""
        easting = f"{self.radius}D * radians({lon} - {self.central_lon}D)"
        return expr(f"CASE WHEN abs({lon}) < double('inf') THEN {easting} END")

    def y(self, lat: str = "lat") -> Column:
        """Return the northing, or null at and beyond the poles."""
        e = f"{self.eccentricity}D"
        isometric_lat = f"ln(tan(pi() / 4 + radians({lat}) / 2)) - {e} * atanh({e} * sin(radians({lat})))"
        return expr(
            f"CASE WHEN abs({lat}) < 90 THEN {self.radius}D * ({isometric_lat}) END"
        )

    def columns(self) -> dict[str, Column]:
        """Return `x` and `y` expressions projected from `lon` and `lat`, for `withColumns`."""
        return {"x": self.x(), "y": self.y()}


MERCATOR = Mercator()


def great_circle_metres(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance in metres, assuming a spherical Earth."""
    sin_half_dlat = f"sin(radians({lat_b} - {lat_a}) / 2)"
    sin_half_dlon = f"sin(radians({lon_b} - {lon_a}) / 2)"
    haversine = f"pow({sin_half_dlat}, 2) + cos(radians({lat_a})) * cos(radians({lat_b})) * pow({sin_half_dlon}, 2)"
    # Rounding error can push the haversine of antipodal points just above 1, where asin is undefined.
    return expr(f"{2 * EARTH_RADIUS} * nanvl(asin(sqrt({haversine})), pi() / 2)")


def turn_angle(heading_a: str, heading_b: str) -> Column:
    """Return the smaller angle between two compass headings, from 0 to 180 degrees."""
    delta = f"abs({heading_b} - {heading_a})"
    return expr(f"least({delta}, 360 - {delta})")


def cell_index(degrees: str) -> Column:
    """Return the grid row or column index for a valid coordinate."""
    return expr(f"int(floor({degrees} * {CELLS_PER_DEGREE}))")


def cell_columns(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Return the `cell_lat` and `cell_lon` expressions of a valid position, for `withColumns`."""
    return {"cell_lat": cell_index(lat), "cell_lon": cell_index(lon)}


def cell_id(lat: str = "lat", lon: str = "lon") -> Column:
    """Return the row-major grid cell ID for a valid position. IDs are less than `NUM_CELL_IDS`."""
    return (
        (cell_index(lat) - _MIN_CELL_ROW) * CELL_IDS_PER_ROW
        + cell_index(lon)
        - _MIN_CELL_COLUMN
    ).cast("long")


def decode_cell_id(cell: str) -> tuple[Column, Column]:
    """Decode a `cell_id` into its grid row and column indices."""
    return (
        expr(f"int({cell} div {CELL_IDS_PER_ROW} + {_MIN_CELL_ROW})"),
        expr(f"int({cell} % {CELL_IDS_PER_ROW} + {_MIN_CELL_COLUMN})"),
    )


def cell_token(lat: str = "lat", lon: str = "lon") -> Column:
    """Return a valid position's grid cell as a string token, such as `274_-1`."""
    return concat_ws(
        "_", cell_index(lat).cast("string"), cell_index(lon).cast("string")
    )
