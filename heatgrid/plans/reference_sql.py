"""Reference SQL for the jobs whose result SQL can state exactly.

The statements are written for DuckDB over the input tables registered as
views under their table names. They compute each result by a different
method than the Spark jobs: plain range joins instead of grid cells, and the
64 half-plane constraints ``n_k . (v - c) <= r * cos(pi/64)`` of the buffer
polygon instead of the closed-form reach. Tests run both and compare.
"""

from __future__ import annotations

# Projected survey points; px, py are null for missing or non-finite coordinates.
_POINTS = """
pts AS (
  SELECT *,
         CASE WHEN isfinite(Longitude) AND isfinite(Latitude)
              THEN 6378137 * radians(Longitude) END AS px,
         CASE WHEN isfinite(Longitude) AND isfinite(Latitude)
              THEN 6378137 * ln(tan(pi() / 4 + radians(Latitude) / 2)) END AS py
  FROM heat_points
)"""

# Projected footprints, their areas (shell minus holes per part), vertices and boxes.
_FOOTPRINTS = """
proj AS (
  SELECT building_id,
         list_transform(geometry, lambda part: list_transform(part, lambda ring: list_transform(ring,
           lambda v: {'x': 6378137 * radians(v.x), 'y': 6378137 * ln(tan(pi() / 4 + radians(v.y) / 2))}))) AS g
  FROM footprints
  WHERE geometry IS NOT NULL AND len(flatten(flatten(geometry))) > 0
),
ring_area AS (
  SELECT building_id, part_no, ring_no,
         abs(list_sum(list_transform(range(1, len(ring)),
           lambda i: (ring[i].x - ring[1].x) * (ring[i + 1].y - ring[1].y)
                   - (ring[i + 1].x - ring[1].x) * (ring[i].y - ring[1].y)))) / 2 AS a
  FROM (
    SELECT building_id, part_no, unnest(part) AS ring, generate_subscripts(part, 1) AS ring_no
    FROM (SELECT building_id, unnest(g) AS part, generate_subscripts(g, 1) AS part_no FROM proj)
  )
),
area AS (
  SELECT building_id,
         sum(CASE WHEN ring_no = 1 THEN coalesce(a, 0) ELSE -coalesce(a, 0) END) AS bldg_area_m2
  FROM ring_area GROUP BY building_id
),
verts AS (
  SELECT building_id, v.x AS x, v.y AS y
  FROM (SELECT building_id, unnest(flatten(flatten(g))) AS v FROM proj)
),
box AS (
  SELECT building_id, min(x) AS xmin, max(x) AS xmax, min(y) AS ymin, max(y) AS ymax
  FROM verts GROUP BY building_id
),
normals AS (
  SELECT cos((k + 0.5) * pi() / 32) AS nx, sin((k + 0.5) * pi() / 32) AS ny FROM range(64) t(k)
)"""

# Smallest radius (up to 200) whose 64-gon holds the whole footprint, per candidate pair.
_NEED = """
cand AS (
  SELECT p.point_id, p.px, p.py, b.building_id
  FROM pts p JOIN box b
    ON b.xmin >= p.px - 200 AND b.xmax <= p.px + 200
   AND b.ymin >= p.py - 200 AND b.ymax <= p.py + 200
),
need AS (
  SELECT c.point_id, c.building_id,
         max(n.nx * (v.x - c.px) + n.ny * (v.y - c.py)) / cos(pi() / 64) AS need_r
  FROM cand c JOIN verts v USING (building_id) CROSS JOIN normals n
  GROUP BY c.point_id, c.building_id
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_POINT_COLS = "p.point_id, p.Longitude, p.Latitude, p.UHI_Class, p.station, p.surveyed_at, p.loaded_at, p.remarks"

_COUNTS = """
agg AS (
  SELECT n.point_id,
         CAST(count_if(need_r <= 50) AS BIGINT) AS c50,
         sum(CASE WHEN need_r <= 50 THEN bldg_area_m2 ELSE 0 END) AS a50,
         CAST(count_if(need_r <= 100) AS BIGINT) AS c100,
         sum(CASE WHEN need_r <= 100 THEN bldg_area_m2 ELSE 0 END) AS a100,
         CAST(count_if(need_r <= 200) AS BIGINT) AS c200,
         sum(CASE WHEN need_r <= 200 THEN bldg_area_m2 ELSE 0 END) AS a200
  FROM need n JOIN area USING (building_id)
  GROUP BY n.point_id
)"""

BUILDING_FEATURES = _with(_POINTS, _FOOTPRINTS, _NEED, _COUNTS) + f"""
SELECT {_POINT_COLS},
       coalesce(c50, 0) AS bldg_count_50m, coalesce(a50, 0.0) AS bldg_area_m2_50m,
       coalesce(c100, 0) AS bldg_count_100m, coalesce(a100, 0.0) AS bldg_area_m2_100m,
       coalesce(c200, 0) AS bldg_count_200m, coalesce(a200, 0.0) AS bldg_area_m2_200m
FROM pts p LEFT JOIN agg a USING (point_id)
"""

ATTACH_ZERO_FILLED = _with(_POINTS, _FOOTPRINTS, _NEED, _COUNTS) + f"""
SELECT {_POINT_COLS}, coalesce(c100, 0) AS bldg_count_100m
FROM pts p LEFT JOIN agg a USING (point_id)
"""

BUILDING_COUNT = _with(_POINTS, _FOOTPRINTS, _NEED, _COUNTS) + """
SELECT point_id, c100 AS bldg_count FROM agg WHERE c100 > 0
"""

BUILDING_AREA_SUM = _with(_POINTS, _FOOTPRINTS, _NEED, _COUNTS) + """
SELECT point_id, a100 AS bldg_area_m2 FROM agg WHERE c100 > 0
"""

JOIN_WITHIN = _with(_POINTS, _FOOTPRINTS, _NEED) + """
SELECT n.point_id, n.building_id, r.radius_m, n.need_r AS reach_m, a.bldg_area_m2
FROM need n JOIN area a USING (building_id)
JOIN (VALUES (50), (100), (200)) r(radius_m) ON n.need_r <= r.radius_m
"""

_COUNT_100 = _with(_POINTS, _FOOTPRINTS, _NEED, _COUNTS) + """,
feat AS (
  SELECT p.point_id, p.UHI_Class, CAST(coalesce(c100, 0) AS DOUBLE) AS v
  FROM pts p LEFT JOIN agg a USING (point_id)
)
"""

SUMMARY_BY_CLASS = _COUNT_100 + """
SELECT UHI_Class, count(v) AS count, avg(v) AS mean, median(v) AS median, stddev_samp(v) AS std,
       min(v) AS min, max(v) AS max
FROM feat WHERE UHI_Class IS NOT NULL GROUP BY UHI_Class
"""

DESCRIBE_FEATURE = _COUNT_100 + """
SELECT count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM feat
"""

DENSITY_BY_CLASS = _with(
    """
heat_head AS (SELECT * FROM heat_points ORDER BY loaded_at, point_id LIMIT 200)""",
    _POINTS.replace("FROM heat_points", "FROM heat_head"),
    _FOOTPRINTS, _NEED, _COUNTS,
) + """,
feat AS (SELECT p.UHI_Class, coalesce(c100, 0) AS v FROM pts p LEFT JOIN agg a USING (point_id))
SELECT UHI_Class, count(v) AS count, avg(v) AS mean, median(v) AS median, stddev_samp(v) AS std,
       min(v) AS min, max(v) AS max
FROM feat WHERE UHI_Class IS NOT NULL GROUP BY UHI_Class
"""

FOOTPRINT_AREA = _with(_FOOTPRINTS) + """
SELECT f.building_id, coalesce(a.bldg_area_m2, 0.0) AS bldg_area_m2
FROM footprints f LEFT JOIN area a USING (building_id)
"""

ROAD_LENGTH = """
WITH seg AS (
  SELECT road_id, part,
         list_transform(part, lambda v: {'x': 6378137 * radians(v.x),
                                        'y': 6378137 * ln(tan(pi() / 4 + radians(v.y) / 2))}) AS p
  FROM (SELECT road_id, unnest(geometry) AS part FROM road_edges)
),
per_part AS (
  SELECT road_id,
         coalesce(list_sum(list_transform(range(1, len(p)),
           lambda i: sqrt((p[i + 1].x - p[i].x) ** 2 + (p[i + 1].y - p[i].y) ** 2))), 0) AS l
  FROM seg
)
SELECT r.road_id, coalesce(sum(l), 0.0) AS road_len_m
FROM road_edges r LEFT JOIN per_part USING (road_id)
GROUP BY r.road_id
"""

CLASS_DISTRIBUTION = """
SELECT UHI_Class, count(*) AS count, count(*) OVER () AS n_classes
FROM heat_points WHERE UHI_Class IS NOT NULL GROUP BY UHI_Class
"""

ENCODE_LABELS = """
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_index
FROM (SELECT DISTINCT UHI_Class AS label FROM heat_points WHERE UHI_Class IS NOT NULL)
"""

BALANCED_WEIGHTS = """
WITH lab AS (SELECT point_id, UHI_Class FROM heat_points WHERE UHI_Class IS NOT NULL),
c AS (SELECT UHI_Class, count(*) AS n_c FROM lab GROUP BY UHI_Class)
SELECT point_id, UHI_Class,
       (SELECT count(*) FROM lab) / ((SELECT count(*) FROM c) * n_c) AS weight
FROM lab JOIN c USING (UHI_Class)
"""

HEAD_POINTS = """
SELECT * FROM heat_points ORDER BY loaded_at, point_id LIMIT 200
"""

PADDED_BBOX = """
SELECT min(Longitude) - 0.01 AS min_lon, min(Latitude) - 0.01 AS min_lat,
       max(Longitude) + 0.01 AS max_lon, max(Latitude) + 0.01 AS max_lat
FROM heat_points WHERE isfinite(Longitude) AND isfinite(Latitude)
"""

MAP_CENTER = """
SELECT avg(CASE WHEN isfinite(Latitude) THEN Latitude END) AS center_lat,
       avg(CASE WHEN isfinite(Longitude) THEN Longitude END) AS center_lon
FROM heat_points
"""

VALIDATE_POINTS = """
SELECT point_id,
       coalesce(isfinite(Longitude) AND isfinite(Latitude)
                AND Longitude BETWEEN -180 AND 180 AND Latitude BETWEEN -90 AND 90, false) AS coords_ok,
       coalesce(UHI_Class IN ('Low', 'Medium', 'High'), false) AS label_ok
FROM heat_points
"""

SELECT_LAYER_COLUMNS = """
SELECT road_id, geometry, highway, name, length FROM road_edges
"""

DRIVABLE_WAYS = """
WITH t AS (
  SELECT way_id, node_ids,
         list_filter(tags, lambda t: t.key = 'highway')[1].value AS highway,
         list_filter(tags, lambda t: t.key = 'name')[1].value AS name,
         list_filter(tags, lambda t: t.key = 'oneway')[1].value AS oneway,
         list_filter(tags, lambda t: t.key = 'junction')[1].value AS junction,
         len(list_filter(tags, lambda t: (t.key = 'area' AND t.value = 'yes')
                                       OR (t.key = 'access' AND t.value = 'private')
                                       OR (t.key = 'motor_vehicle' AND t.value = 'no')
                                       OR (t.key = 'motorcar' AND t.value = 'no'))) AS n_bad
  FROM osm_ways
)
SELECT way_id, highway, name,
       CASE WHEN oneway = '-1' THEN 'backward'
            WHEN oneway = 'yes' OR junction = 'roundabout' THEN 'forward'
            ELSE 'both' END AS direction,
       CAST(len(node_ids) AS INTEGER) AS n_nodes
FROM t
WHERE highway IS NOT NULL AND n_bad = 0
  AND highway NOT IN ('footway', 'cycleway', 'path', 'pedestrian', 'steps', 'track', 'service', 'construction')
"""

STATEMENTS = {
    "building_features": BUILDING_FEATURES,
    "attach_zero_filled": ATTACH_ZERO_FILLED,
    "building_count": BUILDING_COUNT,
    "building_area_sum": BUILDING_AREA_SUM,
    "join_within": JOIN_WITHIN,
    "summary_by_class": SUMMARY_BY_CLASS,
    "describe_feature": DESCRIBE_FEATURE,
    "density_by_class": DENSITY_BY_CLASS,
    "footprint_area": FOOTPRINT_AREA,
    "road_length": ROAD_LENGTH,
    "class_distribution": CLASS_DISTRIBUTION,
    "encode_labels": ENCODE_LABELS,
    "balanced_weights": BALANCED_WEIGHTS,
    "head_points": HEAD_POINTS,
    "padded_bbox": PADDED_BBOX,
    "map_center": MAP_CENTER,
    "validate_points": VALIDATE_POINTS,
    "select_layer_columns": SELECT_LAYER_COLUMNS,
    "drivable_ways": DRIVABLE_WAYS,
}


def oracle_statements() -> dict[str, str]:
    return dict(STATEMENTS)
