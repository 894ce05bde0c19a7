"""Swiss LV95 coordinates: parsing raw register cells and converting to WGS84.

The conversion follows the published rigorous procedure for the Swiss
oblique conformal cylindrical projection: invert the projection onto the
Bessel 1841 ellipsoid (CH1903+), shift the geocentric datum to ETRS89/WGS84
and read latitude and longitude back on the WGS84 ellipsoid.  It is plain
column arithmetic, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from luftgeld.functions.numbers import parse_decimal

# Bessel 1841 ellipsoid and the projection centre (old observatory in Bern),
# as published for the Swiss projection.
BESSEL_A = 6377397.155
BESSEL_E2 = 0.006674372230614
PHI0_DEG = 46.0 + 57.0 / 60.0 + 8.66 / 3600.0
LAMBDA0_DEG = 7.0 + 26.0 / 60.0 + 22.50 / 3600.0
LV95_FALSE_EASTING = 2_600_000.0
LV95_FALSE_NORTHING = 1_200_000.0
# Geocentric translation CH1903+ -> ETRS89 in metres.
DATUM_SHIFT = (674.374, 15.056, 405.346)
# WGS84 ellipsoid.
WGS84_A = 6378137.0
WGS84_E2 = 0.00669437999014

# LV95 box that counts as "inside the country" for enrichment.
EAST_RANGE = (2_400_000.0, 2_900_000.0)
NORTH_RANGE = (1_050_000.0, 1_350_000.0)

_E = math.sqrt(BESSEL_E2)
_PHI0 = math.radians(PHI0_DEG)
_LAMBDA0 = math.radians(LAMBDA0_DEG)
_R = BESSEL_A * math.sqrt(1 - BESSEL_E2) / (1 - BESSEL_E2 * math.sin(_PHI0) ** 2)
_ALPHA = math.sqrt(1 + BESSEL_E2 / (1 - BESSEL_E2) * math.cos(_PHI0) ** 4)
_B0 = math.asin(math.sin(_PHI0) / _ALPHA)
_K = (
    math.log(math.tan(math.pi / 4 + _B0 / 2))
    - _ALPHA * math.log(math.tan(math.pi / 4 + _PHI0 / 2))
    + _ALPHA * _E / 2 * math.log((1 + _E * math.sin(_PHI0)) / (1 - _E * math.sin(_PHI0)))
)


def parse_coordinates(easting: Column | str, northing: Column | str) -> Column:
    """Parse raw register cells into ``struct<east double, north double>``.

    A cell holding ``"E / N"`` is split at the first slash and the second
    argument is ignored; otherwise both cells must hold decimal numbers.
    Any failure nulls both fields.
    """
    e = F.col(easting) if isinstance(easting, str) else easting
    n = F.col(northing) if isinstance(northing, str) else northing
    has_slash = F.coalesce(e.contains("/"), F.lit(False))
    left = F.substring_index(e, "/", 1)
    right = F.regexp_extract(e, r"(?s)^[^/]*/(.*)$", 1)
    east = F.when(has_slash, parse_decimal(left)).otherwise(parse_decimal(e))
    north = F.when(has_slash, parse_decimal(right)).otherwise(parse_decimal(n))
    ok = east.isNotNull() & north.isNotNull()
    return F.struct(F.when(ok, east).alias("east"), F.when(ok, north).alias("north"))


def in_lv95_range(east: Column | str, north: Column | str) -> Column:
    """True inside the national LV95 box, false outside, null when unparsed."""
    e = F.col(east) if isinstance(east, str) else east
    n = F.col(north) if isinstance(north, str) else north
    inside = e.between(*EAST_RANGE) & n.between(*NORTH_RANGE)
    return F.when(e.isNull() | n.isNull(), F.lit(None).cast("boolean")).otherwise(inside)


def _let(value: Column, body) -> Column:
    """Bind ``value`` once and evaluate ``body(value)``.

    The conversion reuses each intermediate result many times; written as
    plain nested expressions the optimizer would copy them into every use
    (and again when a filter is pushed through), so the expression tree
    would grow multiplicatively.  A one-element ``transform`` binds the value
    to a lambda variable, which Catalyst never inlines.
    """
    return F.get(F.transform(F.array(value), body), 0)


def lv95_to_wgs84(east: Column | str, north: Column | str) -> Column:
    """``struct<lat double, lon double>`` in WGS84 degrees from LV95 metres.

    Every step is closed-form:

    1. invert the oblique projection onto the sphere and back to spherical
       coordinates ``(b, l)``;
    2. the ellipsoidal latitude follows from the conformal latitude through
       its standard trigonometric series (terms to e^8, far below 1e-9 rad);
    3. geocentric coordinates on Bessel, shifted by the datum translation;
    4. WGS84 latitude by Bowring's closed form (sub-millimetre near the
       ellipsoid surface).
    """
    e = F.col(east) if isinstance(east, str) else east
    n = F.col(north) if isinstance(north, str) else north
    plane = F.struct(
        ((e - F.lit(LV95_FALSE_EASTING)) / F.lit(_R)).alias("y"),
        ((n - F.lit(LV95_FALSE_NORTHING)) / F.lit(_R)).alias("x"),
    )

    def sphere(v: Column) -> Column:
        y = v["y"]
        bbar = F.lit(2.0) * (F.atan(F.exp(v["x"])) - F.lit(math.pi / 4))
        return F.struct(y.alias("y"), bbar.alias("bbar"))

    def spherical(v: Column) -> Column:
        y, bbar = v["y"], v["bbar"]
        b = F.asin(F.lit(math.cos(_B0)) * F.sin(bbar) + F.lit(math.sin(_B0)) * F.cos(bbar) * F.cos(y))
        l_sphere = F.atan(F.sin(y) / (F.lit(math.cos(_B0)) * F.cos(y) - F.lit(math.sin(_B0)) * F.tan(bbar)))
        chi = F.lit(2.0) * F.atan(
            F.exp((F.log(F.tan(F.lit(math.pi / 4) + b / 2)) - F.lit(_K)) / F.lit(_ALPHA))
        ) - F.lit(math.pi / 2)
        return F.struct(chi.alias("chi"), (F.lit(_LAMBDA0) + l_sphere / F.lit(_ALPHA)).alias("lam"))

    e2 = BESSEL_E2
    c2 = e2 / 2 + 5 * e2**2 / 24 + e2**3 / 12 + 13 * e2**4 / 360
    c4 = 7 * e2**2 / 48 + 29 * e2**3 / 240 + 811 * e2**4 / 11520
    c6 = 7 * e2**3 / 120 + 81 * e2**4 / 1120
    c8 = 4279 * e2**4 / 161280

    def geodetic(v: Column) -> Column:
        chi = v["chi"]
        phi = (
            chi
            + F.lit(c2) * F.sin(F.lit(2.0) * chi)
            + F.lit(c4) * F.sin(F.lit(4.0) * chi)
            + F.lit(c6) * F.sin(F.lit(6.0) * chi)
            + F.lit(c8) * F.sin(F.lit(8.0) * chi)
        )
        return F.struct(phi.alias("phi"), v["lam"].alias("lam"))

    def geocentric(v: Column) -> Column:
        phi, lam = v["phi"], v["lam"]
        n_b = F.lit(BESSEL_A) / F.sqrt(F.lit(1.0) - F.lit(BESSEL_E2) * F.pow(F.sin(phi), 2))
        return F.struct(
            (n_b * F.cos(phi) * F.cos(lam) + F.lit(DATUM_SHIFT[0])).alias("x"),
            (n_b * F.cos(phi) * F.sin(lam) + F.lit(DATUM_SHIFT[1])).alias("y"),
            (n_b * F.lit(1 - BESSEL_E2) * F.sin(phi) + F.lit(DATUM_SHIFT[2])).alias("z"),
        )

    b_axis = WGS84_A * math.sqrt(1 - WGS84_E2)
    ep2 = WGS84_E2 / (1 - WGS84_E2)

    def polar(v: Column) -> Column:
        x, y = v["x"], v["y"]
        return F.struct(F.sqrt(x * x + y * y).alias("p"), v["z"].alias("z"), F.atan2(y, x).alias("lon"))

    def wgs84(v: Column) -> Column:
        p, z = v["p"], v["z"]
        theta = F.atan2(z * F.lit(WGS84_A), p * F.lit(b_axis))
        return F.struct(theta.alias("theta"), p.alias("p"), z.alias("z"), v["lon"].alias("lon"))

    def degrees(v: Column) -> Column:
        theta, p, z = v["theta"], v["p"], v["z"]
        lat = F.atan2(
            z + F.lit(ep2 * b_axis) * F.pow(F.sin(theta), 3),
            p - F.lit(WGS84_E2 * WGS84_A) * F.pow(F.cos(theta), 3),
        )
        return F.struct(F.degrees(lat).alias("lat"), F.degrees(v["lon"]).alias("lon"))

    out = plane
    for step in (sphere, spherical, geodetic, geocentric, polar, wgs84, degrees):
        out = _let(out, step)
    return F.when(e.isNotNull() & n.isNotNull(), out)


def with_wgs84(
    df: DataFrame,
    east: str = "east",
    north: str = "north",
    lat: str = "lat",
    lon: str = "lon",
) -> DataFrame:
    """Add WGS84 ``lat``/``lon`` columns converted from LV95 metres."""
    tmp = "__wgs84"
    out = df.withColumn(tmp, lv95_to_wgs84(east, north))
    return out.withColumns({lat: F.col(f"{tmp}.lat"), lon: F.col(f"{tmp}.lon")}).drop(tmp)
