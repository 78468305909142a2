"""Well-known-binary polygons and multipolygons as numpy rings.

A geometry is ``(kind, parts)``: kind 3 is a polygon and 6 a multipolygon;
``parts`` is a list of polygons, each a list of rings, each an ``(n, 2)``
float array of (x, y) vertices in stored order.
"""

from __future__ import annotations

import struct

import numpy as np

POLYGON, MULTIPOLYGON = 3, 6


class WkbError(ValueError):
    """The bytes are not a polygon or multipolygon in WKB."""


def _read_polygon(buf: bytes, off: int, endian: str):
    (nrings,) = struct.unpack_from(endian + "I", buf, off)
    off += 4
    rings = []
    for _ in range(nrings):
        (npts,) = struct.unpack_from(endian + "I", buf, off)
        off += 4
        pts = np.frombuffer(buf, dtype=np.dtype(endian + "f8"), count=2 * npts, offset=off)
        rings.append(pts.reshape(npts, 2).astype(np.float64))
        off += 16 * npts
    return rings, off


def _read(buf: bytes, off: int):
    endian = "<" if buf[off] == 1 else ">"
    (gtype,) = struct.unpack_from(endian + "I", buf, off + 1)
    off += 5
    if gtype == POLYGON:
        rings, off = _read_polygon(buf, off, endian)
        return POLYGON, [rings], off
    if gtype == MULTIPOLYGON:
        (nparts,) = struct.unpack_from(endian + "I", buf, off)
        off += 4
        parts = []
        for _ in range(nparts):
            kind, sub, off = _read(buf, off)
            if kind != POLYGON:
                raise WkbError("multipolygon member is not a polygon")
            parts.extend(sub)
        return MULTIPOLYGON, parts, off
    raise WkbError(f"unsupported geometry type {gtype}")


def read(buf: bytes):
    """Parse WKB bytes into ``(kind, parts)``."""
    kind, parts, _ = _read(bytes(buf), 0)
    return kind, parts


def _polygon_bytes(rings) -> bytes:
    out = [struct.pack("<BII", 1, POLYGON, len(rings))]
    for r in rings:
        r = np.ascontiguousarray(r, dtype="<f8")
        out.append(struct.pack("<I", len(r)))
        out.append(r.tobytes())
    return b"".join(out)


def write(kind: int, parts) -> bytes:
    """Little-endian WKB of a polygon (one part) or multipolygon."""
    if kind == POLYGON:
        return _polygon_bytes(parts[0])
    return struct.pack("<BII", 1, MULTIPOLYGON, len(parts)) + b"".join(_polygon_bytes(p) for p in parts)


def bounds(parts):
    """(xmin, ymin, xmax, ymax) over all finite vertices, or NaNs when there are none."""
    pts = np.vstack([r for p in parts for r in p if len(r)]) if parts else np.empty((0, 2))
    pts = pts[np.isfinite(pts).all(axis=1)]
    if not len(pts):
        return (np.nan,) * 4
    return (float(pts[:, 0].min()), float(pts[:, 1].min()), float(pts[:, 0].max()), float(pts[:, 1].max()))
