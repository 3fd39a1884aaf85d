"""Planar geometry on latitude and longitude in degrees.

A *point* is any struct column with the fields ``lat`` and ``lon``.
"""

import math
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard geohash base32 alphabet; each character encodes five bits.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
_DIGIT_BITS = 5


def point() -> Column:
    """Build a point struct from the ``lat`` and ``lon`` columns."""
    return F.struct("lat", "lon")


@dataclass(frozen=True)
class Plane:
    """Local equirectangular projection. Defaults are accurate near 55.75 degrees north or south."""

    km_per_lat: float = 111.32
    km_per_lon: float = 62.65

    @classmethod
    def at_latitude(cls, latitude: float) -> Self:
        """Create a projection centred on ``latitude``, in degrees."""
        return cls(km_per_lon=cls.km_per_lat * math.cos(math.radians(latitude)))

    def length(self, dlat: Column, dlon: Column) -> Column:
        """Return the length in km of a displacement given in degrees."""
        north_km = dlat * self.km_per_lat
        east_km = dlon * self.km_per_lon
        return F.sqrt(north_km * north_km + east_km * east_km)

    def distance(self, a: Column, b: Column) -> Column:
        """Return the distance in km between two points."""
        return self.length(a["lat"] - b["lat"], a["lon"] - b["lon"])

    def tile(self, side_km: float) -> list[Column]:
        """Return ``tile_y`` and ``tile_x`` of the square tile containing ``lat`` and ``lon``."""
        return [
            F.floor(F.col("lat") * (self.km_per_lat / side_km)).alias("tile_y"),
            F.floor(F.col("lon") * (self.km_per_lon / side_km)).alias("tile_x"),
        ]


DEFAULT_PROJECTION = Plane()


def polygon_contains(ring: Column, location: Column) -> Column:
    """Check whether the polygon with vertices ``ring`` contains the point ``location``.

    Uses ray casting (even-odd rule): a point is inside if an eastward ray crosses an odd number
    of edges. The ring is implicitly closed from its last vertex to its first.
    """

    def crosses_ray(start: Column, index: Column) -> Column:
        end = ring[(index + 1) % F.size(ring)]
        straddles = (start["lat"] > location["lat"]) != (end["lat"] > location["lat"])
        fraction = F.try_divide(
            location["lat"] - start["lat"], end["lat"] - start["lat"]
        )
        return straddles & (
            location["lon"] < start["lon"] + fraction * (end["lon"] - start["lon"])
        )

    return F.size(F.filter(ring, crosses_ray)) % 2 == 1


def geohash_tile(precision: int) -> list[Column]:
    """Return ``tile_y`` and ``tile_x`` of the geohash tile containing ``lat`` and ``lon``.

    Boundary points go to the north or east tile. Maximum coordinates are clamped to the last tile.
    """
    lat_bits, lon_bits = _axis_bits(precision)
    return [
        _axis_index(F.col("lat"), 180.0, lat_bits).alias("tile_y"),
        _axis_index(F.col("lon"), 360.0, lon_bits).alias("tile_x"),
    ]


def encode_geohash(precision: int) -> Column:
    """Encode the tile columns from :func:`geohash_tile` as a geohash string."""
    lat_bits, lon_bits = _axis_bits(precision)

    def get_bit(position: int) -> Column:
        axis, n_bits = ("tile_y", lat_bits) if position % 2 else ("tile_x", lon_bits)
        return F.getbit(axis, F.lit(n_bits - 1 - position // 2)).cast("int")

    def encode_digit(index: int) -> Column:
        bits = map(get_bit, range(index * _DIGIT_BITS, (index + 1) * _DIGIT_BITS))
        value = reduce(lambda acc, bit: acc * 2 + bit, bits)
        return F.substring(F.lit(GEOHASH_ALPHABET), value + 1, 1)

    return F.concat(*map(encode_digit, range(precision)))


def _axis_bits(precision: int) -> tuple[int, int]:
    total_bits = precision * _DIGIT_BITS
    return total_bits // 2, total_bits - total_bits // 2


def _axis_index(degrees: Column, extent: float, n_bits: int) -> Column:
    # Divide before adding the offset so tiny negative coordinates are not lost to rounding.
    index = F.floor(degrees / (extent / 2**n_bits)) + 2 ** (n_bits - 1)
    return F.least(index, F.lit(2**n_bits - 1))
