"""British National Grid (EPSG:27700) to WGS84 longitude and latitude (EPSG:4326).

Grid metres become OSGB36 latitude and longitude by the inverse transverse
Mercator projection on the Airy 1830 ellipsoid, then move to WGS84 by a
seven-parameter Helmert shift through earth-centred cartesian coordinates.
The published accuracy of this shift is a few metres.  All steps are
vectorised over every vertex of a batch.
"""

from __future__ import annotations

import numpy as np

# Airy 1830 ellipsoid and National Grid projection constants.
AIRY_A, AIRY_B = 6377563.396, 6356256.909
GRID_F0 = 0.9996012717
GRID_LAT0, GRID_LON0 = np.radians(49.0), np.radians(-2.0)
GRID_E0, GRID_N0 = 400000.0, -100000.0

# WGS84 ellipsoid.
WGS84_A, WGS84_B = 6378137.0, 6356752.314245

# OSGB36 -> WGS84 Helmert parameters: translations (m), scale (ppm), rotations (arc-seconds).
HELMERT_T = (446.448, -125.157, 542.060)
HELMERT_S_PPM = -20.4894
HELMERT_R_SEC = (0.1502, 0.2470, 0.8421)


def _meridional_arc(lat, b, f0, n):
    d, s = lat - GRID_LAT0, lat + GRID_LAT0
    return b * f0 * (
        (1 + n + 5 / 4 * n**2 + 5 / 4 * n**3) * d
        - (3 * n + 3 * n**2 + 21 / 8 * n**3) * np.sin(d) * np.cos(s)
        + (15 / 8 * n**2 + 15 / 8 * n**3) * np.sin(2 * d) * np.cos(2 * s)
        - 35 / 24 * n**3 * np.sin(3 * d) * np.cos(3 * s)
    )


def grid_to_osgb36(e: np.ndarray, n_: np.ndarray):
    """Eastings and northings to OSGB36 latitude and longitude in radians."""
    a, b, f0 = AIRY_A, AIRY_B, GRID_F0
    e2 = 1 - b * b / (a * a)
    n = (a - b) / (a + b)
    lat = (n_ - GRID_N0) / (a * f0) + GRID_LAT0
    m = _meridional_arc(lat, b, f0, n)
    for _ in range(20):
        lat = lat + (n_ - GRID_N0 - m) / (a * f0)
        m = _meridional_arc(lat, b, f0, n)
        if np.all(np.abs(n_ - GRID_N0 - m) < 1e-5):
            break
    s, c, t = np.sin(lat), np.cos(lat), np.tan(lat)
    nu = a * f0 / np.sqrt(1 - e2 * s * s)
    rho = a * f0 * (1 - e2) / (1 - e2 * s * s) ** 1.5
    eta2 = nu / rho - 1
    sec = 1 / c
    vii = t / (2 * rho * nu)
    viii = t / (24 * rho * nu**3) * (5 + 3 * t**2 + eta2 - 9 * t**2 * eta2)
    ix = t / (720 * rho * nu**5) * (61 + 90 * t**2 + 45 * t**4)
    x = sec / nu
    xi = sec / (6 * nu**3) * (nu / rho + 2 * t**2)
    xii = sec / (120 * nu**5) * (5 + 28 * t**2 + 24 * t**4)
    xiia = sec / (5040 * nu**7) * (61 + 662 * t**2 + 1320 * t**4 + 720 * t**6)
    de = e - GRID_E0
    lat_out = lat - vii * de**2 + viii * de**4 - ix * de**6
    lon_out = GRID_LON0 + x * de - xi * de**3 + xii * de**5 - xiia * de**7
    return lat_out, lon_out


def _to_cartesian(lat, lon, a, b):
    e2 = 1 - b * b / (a * a)
    nu = a / np.sqrt(1 - e2 * np.sin(lat) ** 2)
    return nu * np.cos(lat) * np.cos(lon), nu * np.cos(lat) * np.sin(lon), (1 - e2) * nu * np.sin(lat)


def _from_cartesian(x, y, z, a, b):
    e2 = 1 - b * b / (a * a)
    p = np.sqrt(x * x + y * y)
    lat = np.arctan2(z, p * (1 - e2))
    for _ in range(10):
        nu = a / np.sqrt(1 - e2 * np.sin(lat) ** 2)
        lat = np.arctan2(z + e2 * nu * np.sin(lat), p)
    return lat, np.arctan2(y, x)


def _helmert(x, y, z):
    tx, ty, tz = HELMERT_T
    s = HELMERT_S_PPM * 1e-6
    rx, ry, rz = (np.radians(v / 3600.0) for v in HELMERT_R_SEC)
    return (tx + (1 + s) * x - rz * y + ry * z,
            ty + rz * x + (1 + s) * y - rx * z,
            tz - ry * x + rx * y + (1 + s) * z)


def grid_to_wgs84(e: np.ndarray, n: np.ndarray):
    """Eastings and northings (metres) to WGS84 (longitude, latitude) in degrees."""
    e = np.asarray(e, dtype=float)
    n = np.asarray(n, dtype=float)
    lat, lon = grid_to_osgb36(e, n)
    x, y, z = _to_cartesian(lat, lon, AIRY_A, AIRY_B)
    lat2, lon2 = _from_cartesian(*_helmert(x, y, z), WGS84_A, WGS84_B)
    return np.degrees(lon2), np.degrees(lat2)


def reproject_parts(parts):
    """Every vertex of a geometry moved from grid metres to WGS84 degrees, rings and order kept."""
    sizes = [len(r) for p in parts for r in p]
    if not sizes:
        return parts
    pts = np.vstack([r for p in parts for r in p])
    lon, lat = grid_to_wgs84(pts[:, 0], pts[:, 1])
    moved = np.column_stack([lon, lat])
    out, k = [], 0
    for p in parts:
        rings = []
        for r in p:
            rings.append(moved[k:k + len(r)])
            k += len(r)
        out.append(rings)
    return out
