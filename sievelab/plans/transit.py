"""Routing, reachability and graph analysis for a transit network.

Maps are sectioned files (see `networks`): `[Vertices]` lists stops as `id name`, `[Edges]` lists directed links as
`from to seconds`, and `[destination station]` lists destination names. Stops that share a name form a station.
"""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievelab.functions.parsing import parse_decimal, parse_integer
from sievelab.operators import graphs, partitioning, paths
from sievelab.operators.cleaning import find_duplicates
from sievelab.operators.joins import lookup_join, existence_join
from sievelab.plans.networks import load_sections, section
from sievelab.runtime import checkpoint, create_small_table
from sievelab.sources.readers import UTF8
from sievelab.sources.sinks import write_reports

__all__ = [
    "transit_route",
    "transit_graph_load",
    "transit_shortest_paths",
    "transit_station_reachability",
    "transit_components",
    "transit_degree_ranking",
    "transit_interchanges",
    "transit_districts",
]

DEFAULT_ORIGIN = "Ostrevane Central"
STOPS = "[Vertices]"
LINKS = "[Edges]"
DESTINATIONS = "[destination station]"


class TransitMap:
    """Validated stops and links parsed from a set of map files."""

    def __init__(self, spark: SparkSession, source: str, encoding: str = UTF8):
        self._lines = checkpoint(
            load_sections(spark, source, encoding, (STOPS, LINKS, DESTINATIONS))
        )

    def _stop_lines(self) -> DataFrame:
        name = F.regexp_extract("line_text", r"(?s)\A[^ \t]+[ \t]+(.+)", 1)
        stops = section(self._lines, STOPS).withColumns(
            {"id": parse_integer(F.get("fields", 0)), "name": name}
        )
        return stops.withColumn(
            "reason",
            F.when(F.isnull("id"), "bad id").when(F.col("name") == "", "no name"),
        )

    def _link_lines(self) -> DataFrame:
        src, dst, seconds = (F.get("fields", index) for index in range(3))
        link_columns = {
            "src": parse_integer(src),
            "dst": parse_integer(dst),
            "weight": parse_decimal(seconds),
        }
        links = section(self._lines, LINKS).withColumns(link_columns)
        for endpoint in ("src", "dst"):
            links = existence_join(
                links,
                self.stops.select(F.col("id").alias(endpoint)),
                [endpoint],
                f"{endpoint}_known",
            )
        reason = """CASE WHEN size(fields) != 3 THEN 'not three fields'
                         WHEN NOT (src_known AND dst_known) THEN 'unknown stop'
                         WHEN src = dst THEN 'link to itself'
                         WHEN weight IS NULL OR weight <= 0 THEN 'bad seconds' END"""
        return links.withColumn("reason", F.expr(reason))

    @cached_property
    def stops(self) -> DataFrame:
        """Valid stops (`id`, `name`), deduplicated by `id`, keeping the name that sorts first."""
        return checkpoint(
            self._stop_lines()
            .filter("reason IS NULL")
            .groupBy("id")
            .agg(F.min("name").alias("name"))
        )

    @cached_property
    def links(self) -> DataFrame:
        """Valid links (`src`, `dst`, `weight` in seconds), keeping the minimum weight per `src` and `dst`."""
        valid_links = self._link_lines().filter("reason IS NULL")
        return checkpoint(
            valid_links.groupBy("src", "dst").agg(F.min("weight").alias("weight"))
        )

    def rejected_lines(self) -> DataFrame:
        columns = ("file_path", "line_no", "section_name", "line_text", "reason")
        lines = (
            self._stop_lines()
            .select(*columns)
            .union(self._link_lines().select(*columns))
        )
        return lines.filter("reason IS NOT NULL")

    def destinations(self) -> DataFrame:
        return section(self._lines, DESTINATIONS).select(
            F.col("line_text").alias("destination")
        )

    def station(self, name: str) -> DataFrame:
        return self.stops.filter(F.col("name") == name)

    def travel_times(self, origin: str) -> DataFrame:
        """Return each stop's shortest-path `cost` and `predecessor` from station `origin`, null if unreachable."""
        return self.stops.join(
            paths.shortest_paths(self.links, self.station(origin)), "id", "left"
        )


def transit_route(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    origin: str = DEFAULT_ORIGIN,
    destinations: Sequence[str] = (),
    encoding: str = UTF8,
) -> DataFrame:
    """Return the stops on the fastest route from `origin` to each of `destinations` (default: those in the map files).

    If `output` is set, write the routes and a report of unknown or unreachable destinations.
    """
    network = TransitMap(spark, source, encoding)
    destinations_df = create_small_table(
        spark, [(name,) for name in destinations], "destination string"
    )
    requested = (destinations_df if destinations else network.destinations()).distinct()
    reachable = checkpoint(network.travel_times(origin).filter("cost IS NOT NULL"))
    stations = reachable.groupBy(F.col("name").alias("destination")).agg(
        F.expr("min_by(id, struct(cost, id)) AS target")
    )
    targets = checkpoint(stations.join(requested, "destination"))
    steps = lookup_join(
        paths.reconstruct_paths(reachable, targets.selectExpr("target AS id")),
        targets,
        ["target"],
        "inner",
    )
    stop_details = lookup_join(
        reachable,
        reachable.selectExpr("id AS predecessor", "name AS predecessor_name"),
        ["predecessor"],
    )
    routes = (
        lookup_join(steps, stop_details, ["id"], "inner")
        .select(
            "destination",
            "step_no",
            "id",
            "name",
            "predecessor",
            "predecessor_name",
            "cost",
        )
        .withColumnsRenamed(
            {"id": "stop_id", "name": "stop_name", "predecessor": "predecessor_id"}
        )
    )
    if output:
        stop_names = network.stops.selectExpr("name AS destination")
        unrouted = existence_join(
            requested.join(targets, "destination", "left_anti"),
            stop_names,
            ["destination"],
            "known",
        )
        unrouted_report = unrouted.selectExpr(
            "destination", "if(known, 'unreachable', 'unknown') AS problem"
        )
        write_reports(
            output,
            routes=routes.orderBy("destination", "step_no"),
            unrouted=unrouted_report,
        )
    return routes


def transit_graph_load(
    spark: SparkSession, source: str, output: str | None = None, encoding: str = UTF8
) -> DataFrame:
    """Return each stop with its weighted adjacency list. Optionally write stops, links and quarantined lines."""
    network = TransitMap(spark, source, encoding)
    if output:
        network.stops.write.parquet(f"{output}/stops")
        network.links.write.parquet(f"{output}/links")
        write_reports(output, quarantine=network.rejected_lines())
    stops = lookup_join(
        network.stops, network.stops.groupBy("name").count(), ["name"], "inner"
    )
    return stops.join(
        graphs.build_adjacency_list(network.links), "id", "left"
    ).selectExpr(
        "id AS stop_id",
        "name AS stop_name",
        "count AS same_name_stops",
        "coalesce(neighbours, array()) AS neighbours",
        "coalesce(weights, array()) AS link_seconds",
    )


def transit_shortest_paths(
    spark: SparkSession, source: str, origin: str = DEFAULT_ORIGIN, encoding: str = UTF8
) -> DataFrame:
    """Return each stop's minimum travel time from station `origin` and its predecessor on the shortest path."""
    times = TransitMap(spark, source, encoding).travel_times(origin)
    return times.selectExpr(
        "id AS stop_id", "name AS stop_name", "cost", "predecessor AS predecessor_id"
    )


def transit_station_reachability(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    origin: str = DEFAULT_ORIGIN,
    encoding: str = UTF8,
) -> DataFrame:
    """Merge stops into stations and compute hop counts from `origin`. Optionally report whether all are reachable."""
    network = TransitMap(spark, source, encoding)
    stations, links = map(
        checkpoint, graphs.merge_vertices(network.stops, network.links, "name")
    )
    result = (
        stations.join(links.groupBy(F.col("src").alias("id")).count(), "id", "left")
        .join(
            paths.hop_counts(links, stations.filter(F.col("name") == origin)),
            "id",
            "left",
        )
        .select("id", "name", "members", F.zeroifnull("count"), "hops")
        .toDF("station_id", "station_name", "stops", "neighbour_stations", "hops")
    )
    if output:
        coverage = result.selectExpr("count(*) AS stations", "count(hops) AS reached")
        write_reports(
            output,
            coverage=coverage.withColumn("all_reached", F.expr("reached = stations")),
        )
    return result


def transit_components(
    spark: SparkSession, source: str, encoding: str = UTF8
) -> DataFrame:
    """Compute the network's connected components to identify disconnected stops."""
    network = TransitMap(spark, source, encoding)
    return graphs.connected_components(network.stops, network.links).withColumnRenamed(
        "id", "stop_id"
    )


def transit_degree_ranking(
    spark: SparkSession, source: str, k: int = 10, encoding: str = UTF8
) -> DataFrame:
    """Return the top `k` stops by in-degree."""
    network = TransitMap(spark, source, encoding)
    top_stops = network.stops.join(
        F.broadcast(graphs.degree_ranking(network.links, k)), "id"
    )
    return top_stops.selectExpr(
        "place", "id AS stop_id", "name AS stop_name", "in_degree"
    )


def transit_interchanges(
    spark: SparkSession, source: str, encoding: str = UTF8
) -> DataFrame:
    """Return interchange stops, i.e. those that share a name with another stop."""
    return find_duplicates(TransitMap(spark, source, encoding).stops, ["name"]).toDF(
        "stop_id", "stop_name"
    )


def transit_districts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    districts: int = 8,
    origin: str = DEFAULT_ORIGIN,
    encoding: str = UTF8,
) -> DataFrame:
    """Partition the network into `districts` with balanced link counts and few cut edges, then route by district.

    Return each stop's district, `border_links` (outgoing cut edges) and minimum `cost` from `origin`. Partitioning is
    independent of stop IDs. If `output` is set, report each district's total and outgoing cross-district link counts.
    """
    network = TransitMap(spark, source, encoding)
    order = partitioning.locality_order(network.stops, network.links)
    assignments = partitioning.assign_balanced_partitions(order, districts)
    links = partitioning.flag_cut_edges(network.links, assignments)
    cut_edge_count = F.count_if("crosses").alias("border_links")
    if output:
        sizes = links.groupBy((F.col("part") + 1).alias("district_no")).agg(
            F.count("*").alias("links"), cut_edge_count
        )
        write_reports(output, districts=sizes)
    block_size = min(
        math.ceil(max(network.links.count(), 1) / districts), graphs.EDGES_PER_BLOCK
    )
    costs = paths.shortest_costs(
        network.links, network.station(origin), block_size, order
    )
    border_counts = links.groupBy(F.col("src").alias("id")).agg(cut_edge_count)
    stops = (
        network.stops.join(assignments, "id")
        .join(border_counts, "id", "left")
        .join(costs, "id", "left")
    )
    output_exprs = (
        "part + 1 AS district_no",
        "zeroifnull(border_links) AS border_links",
        "cost",
    )
    return stops.selectExpr("id AS stop_id", "name AS stop_name", *output_exprs)
