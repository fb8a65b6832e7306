import math
from collections import defaultdict

from heatgrid.operators.tiles import tile_pyramid


def test_every_level_counts_all_points(spark):
    rows = [(-49.3 + i / 500, -25.4 - i * i / 5000, ("High", "Low", "Medium")[i * i % 3]) for i in range(60)]
    rows += [(0.0, 0.0, "Low"), (0.0, 0.0, "High"), (180.0, 10.0, "Medium"), (-180.0, 10.0, "Medium")]
    odd = [(None, 1.0, "Low"), (math.nan, 1.0, "Low"), (1.0, 86.0, "Low"), (200.0, 1.0, "Low")]
    df = spark.createDataFrame(rows + odd, "Longitude double, Latitude double, pred_class string")
    found = {tuple(r)[:3]: r for r in tile_pyramid(df, 18).collect()}
    expected = defaultdict(list)
    for lon, lat, kind in rows:
        for zoom in range(19):
            n = 2 ** zoom
            phi = math.radians(lat)
            x = min(n - 1, math.floor((lon + 180) / 360 * n))
            y = math.floor((1 - math.log(math.tan(phi) + 1 / math.cos(phi)) / math.pi) / 2 * n)
            expected[zoom, x, y].append((lon, lat, kind))
    assert found.keys() == expected.keys()
    for tile, own in expected.items():
        r, kinds = found[tile], [k for *_, k in own]
        counts = [kinds.count(k) for k in ("High", "Low", "Medium")]
        assert [r.points, r.high, r.low, r.medium] == [len(own), *counts]
        assert abs(r.Longitude - sum(p[0] for p in own) / len(own)) < 1e-9
        assert abs(r.Latitude - sum(p[1] for p in own) / len(own)) < 1e-9
        assert r.color == ("red", "blue", "orange")[counts.index(max(counts))]
