"""The main street network with edges between true junctions.

Street edges end where one map way ends and the next begins, also in the middle of
a street. Here chains of such edges become one, by list ranking: each step from
node to node points at the one before it, and by repeatedly following the pointer
of that step's pointer every step learns where its run starts and how far away that
is. The rounds grow with the logarithm of the longest run. Islands are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatgrid.functions.geometry import haversine_m
from heatgrid.operators.components import connected_components
from heatgrid.session import stored


def directed_steps(edges: DataFrame) -> DataFrame:
    """One row per pair of successive nodes of every edge: from ``a`` to ``b``, with positions and way."""
    line = F.col("geometry")[0]
    nodes = F.transform("node_ids", lambda n, i: F.struct(n.alias("node"), F.get(line, i)["x"].alias("lon"),
                                                          F.get(line, i)["y"].alias("lat")))
    pairs = F.arrays_zip(F.slice(nodes, 1, F.size(nodes) - 1).alias("a"), F.slice(nodes, 2, F.size(nodes) - 1).alias("b"))
    steps = edges.select("way_id", "highway", "name", F.struct("u", "v", "key").alias("edge"), F.posexplode(pairs).alias("at", "s"))
    return steps.select(
        F.col("s.a.node").alias("a"), F.col("s.b.node").alias("b"), F.struct("edge", "at").alias("step"), "way_id", "highway",
        "name", F.col("s.a").alias("start"), F.col("s.b").alias("end"),
        haversine_m(F.col("s.a.lon"), F.col("s.a.lat"), F.col("s.b.lon"), F.col("s.b.lat")).alias("length"))


def nodes_of_steps(steps: DataFrame) -> DataFrame:
    """(node, through, low, high): whether a street merely passes through the node, and between which two.

    That is so when the node has one step in and one out, to different nodes, or
    these and their reverses. Any other node is a junction.
    """
    ends = steps.select(F.explode(F.array(
        F.struct(F.col("b").alias("node"), F.col("a").alias("into"), F.lit(None).cast("long").alias("out")),
        F.struct(F.col("a").alias("node"), F.lit(None).cast("long").alias("into"), F.col("b").alias("out")))).alias("e"))
    seen = ends.select("e.*").groupBy("node").agg(
        F.count("into").alias("ins"), F.count("out").alias("outs"),
        *[f(c).alias(f"{n}_{c}") for c in ("into", "out") for n, f in (("low", F.min), ("high", F.max))])
    low, high = F.least("low_into", "low_out"), F.greatest("high_into", "high_out")
    one_way = (F.col("ins") == 1) & (F.col("outs") == 1)
    both_ways = ((F.col("ins") == 2) & (F.col("outs") == 2) & (F.col("low_into") == F.col("low_out"))
                 & (F.col("high_into") == F.col("high_out")))
    differ = (low != high) & (low != F.col("node")) & (high != F.col("node"))
    return seen.select("node", F.coalesce((one_way | both_ways) & differ, F.lit(False)).alias("through"),
                       low.alias("low"), high.alias("high"))


def main_network(steps: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Steps and nodes of the connected part with the most junctions; of several, that with the smallest node.

    A ring without any junction gets one, its smallest node.
    """
    parts = connected_components(steps.select("a", "b"))
    nodes = nodes.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = nodes.groupBy("component").agg(F.count(F.when(~F.col("through"), 1)).alias("junctions"))
    main = sizes.orderBy(F.desc(F.greatest("junctions", F.lit(1))), "component").first()
    if main is None:
        return steps, nodes.drop("component")
    nodes = nodes.where(F.col("component") == main["component"])
    if not main["junctions"]:
        nodes = nodes.withColumn("through", F.col("through") & (F.col("node") != main["component"]))
    nodes = stored(nodes.drop("component"), "network-nodes")
    return steps.join(nodes.select(F.col("node").alias("a")), "a", "left_semi"), nodes


def _run_starts(steps: DataFrame, nodes: DataFrame) -> DataFrame:
    """(a, b, head_a, head_b, before) for each step that leaves a node on its way through.

    ``head_a`` to ``head_b`` is the first step of its run, ``before`` the number
    of steps from there. Two nodes name such a step, as no other joins them in
    its direction.
    """
    passing = nodes.where("through").select(F.col("node").alias("a"), "low", "high")
    came_from = F.when(F.col("b") == F.col("low"), F.col("high")).otherwise(F.col("low"))
    found = steps.select("a", "b").join(passing, "a").select(
        "a", "b", came_from.alias("head_a"), F.col("a").alias("head_b"), F.lit(1).cast("long").alias("before"))
    found = stored(found, "network-runs")
    while True:
        ahead = found.select(F.col("a").alias("head_a"), F.col("b").alias("head_b"), F.col("head_a").alias("next_a"),
                             F.col("head_b").alias("next_b"), F.col("before").alias("more"))
        joined = stored(found.join(ahead, ["head_a", "head_b"], "left"), "network-runs")
        if not joined.where(F.col("more").isNotNull()).limit(1).count():
            return found
        found = joined.select("a", "b", F.coalesce("next_a", "head_a").alias("head_a"),
                              F.coalesce("next_b", "head_b").alias("head_b"),
                              (F.col("before") + F.coalesce("more", F.lit(0))).alias("before"))


def simplify_network(edges: DataFrame) -> DataFrame:
    """One directed edge per run of steps between successive junctions of the main network.

    ``edges`` are directed edges with their ``node_ids``, as of
    :func:`heatgrid.operators.roads.road_edges_in_bbox`. Columns: u, v, key
    (numbers edges with the same ends), node_ids in travel order, way_ids,
    highway and name (the distinct values of the ways), length in great-circle
    metres and geometry (one part).
    """
    steps = stored(directed_steps(edges), "network-steps")
    steps, nodes = main_network(steps, stored(nodes_of_steps(steps), "network-nodes"))
    steps = steps.join(_run_starts(steps, nodes), ["a", "b"], "left")
    # Steps straight from junction to junction may have twins, so each is its own run.
    ends = nodes.select(F.col("node").alias("b"), "through")
    single = F.col("before").isNull() & ~F.col("through")
    steps = steps.join(ends, "b").select(
        F.coalesce("head_a", "a").alias("u"), F.coalesce("head_b", "b").alias("second"), F.when(single, F.col("step")).alias("twin"),
        F.struct(F.coalesce("before", F.lit(0)).alias("before"), "start", "end", "way_id", "highway", "name", "length").alias("s"))
    runs = steps.groupBy("u", "second", "twin").agg(F.array_sort(F.collect_list("s")).alias("run"))
    vertices = F.concat(F.array(F.col("run")[0]["start"]), F.col("run.end"))
    values = lambda c: F.array_sort(F.array_compact(F.array_distinct(F.col(f"run.{c}"))))
    runs = runs.select(
        "u", F.element_at("run", -1)["end"]["node"].alias("v"), F.transform(vertices, lambda n: n["node"]).alias("node_ids"),
        values("way_id").alias("way_ids"), values("highway").alias("highway"), values("name").alias("name"),
        F.aggregate("run.length", F.lit(0.0), lambda total, part: total + part).alias("length"),
        F.array(F.transform(vertices, lambda n: F.struct(n["lon"].alias("x"), n["lat"].alias("y")))).alias("geometry"))
    order = Window.partitionBy("u", "v").orderBy("node_ids", "way_ids")
    return runs.withColumn("key", (F.row_number().over(order) - 1).cast("int")).select(
        "u", "v", "key", "node_ids", "way_ids", "highway", "name", "length", "geometry")
