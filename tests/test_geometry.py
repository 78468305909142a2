import numpy as np
import pytest

from estatelens.geometry import projection, wkb


def square(x0, y0, x1, y1):
    return np.array([[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]], float)


DISTRICT = [[square(0, 0, 10, 10)]]
HOLED = [[square(0, 0, 10, 10), square(4, 4, 6, 6)[::-1]]]
NOTCHED = [[np.array([[0, 0], [10, 0], [10, 10], [6, 10], [6, 5], [4, 5], [4, 10], [0, 10], [0, 0]], float)]]
BOW_TIE = [[np.array([[0, 0], [2, 2], [2, 0], [0, 2], [0, 0]], float)]]


def closed(points):
    return np.vstack([points, points[:1]]).astype(float)


STAR = closed(np.array([[np.cos(a), np.sin(a)] for a in np.arange(5) * 4 * np.pi / 5]) * 500 + 5e5)


def test_wkb_round_trip():
    parts = [[square(0, 0, 1, 1)], [square(2, 2, 3, 3), square(2.2, 2.2, 2.4, 2.4)]]
    kind, back = wkb.read(wkb.write(wkb.MULTIPOLYGON, parts))
    assert kind == wkb.MULTIPOLYGON
    assert all(np.array_equal(a, b) for pa, pb in zip(parts, back) for a, b in zip(pa, pb))


def test_projection_control_point():
    # Worked example of the national grid inverse projection: E 651409.903, N 313177.270.
    lat, lon = projection.grid_to_osgb36(np.array([651409.903]), np.array([313177.270]))
    assert np.degrees(lat)[0] == pytest.approx(52 + 39 / 60 + 27.2531 / 3600, abs=1e-7)
    assert np.degrees(lon)[0] == pytest.approx(1 + 43 / 60 + 4.5177 / 3600, abs=1e-7)
    lon84, lat84 = projection.grid_to_wgs84(np.array([651409.903]), np.array([313177.270]))
    assert lat84[0] == pytest.approx(52.65798, abs=5e-5) and lon84[0] == pytest.approx(1.71605, abs=5e-5)
