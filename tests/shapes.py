"""Made-up shapes for tests, given in projected units."""

import math

R = 6378137.0


def lonlat(x: float, y: float) -> dict:
    """Inverse Web Mercator: the lon/lat vertex whose projection is (x, y)."""
    return {"x": math.degrees(x / R), "y": math.degrees(2 * math.atan(math.exp(y / R)) - math.pi / 2)}


def box(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def polygon(*parts):
    """Projected offsets -> lon/lat polygon: parts of rings of (x, y)."""
    return [[[lonlat(x, y) for x, y in ring] for ring in part] for part in parts]


def line(*parts):
    return [[lonlat(x, y) for x, y in part] for part in parts]
