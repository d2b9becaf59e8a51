"""Water-network and task-plan jobs, and loading of the sectioned text format they share with transit maps.

`source` contains the `network_lines` table (`file_path`, `line_no`, `raw_line`) or points to a directory of raw
files. A header like `[PIPES]` starts a section, fields are delimited by spaces or tabs, and IDs are global across
files.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievelab.functions.parsing import parse_decimal, parse_integer
from sievelab.operators.graphs import filter_edges_by_vertices, component_roots
from sievelab.operators.joins import lookup_join
from sievelab.operators.paths import critical_path
from sievelab.runtime import checkpoint
from sievelab.sources.readers import UTF8, read_file_lines, read_table
from sievelab.sources.records import tag_sections
from sievelab.sources.sinks import write_reports

__all__ = ["network_sections", "water_isolation_valves", "plan_critical_path"]

logger = logging.getLogger(__name__)

# Sections that list a water network's nodes, and the ID prefix of helper nodes used only to model valves.
NODE_SECTIONS = ("[JUNCTIONS]", "[TANKS]", "[RESERVOIRS]")
HELPER_NODE_PREFIX = "NV"


def load_sections(
    spark: SparkSession, source: str, encoding: str = UTF8, sections: Sequence[str] = ()
) -> DataFrame:
    """Load the data lines of all files, optionally filtered to the given `sections`."""
    lines = read_table(
        spark,
        source,
        "network_lines",
        otherwise=lambda: read_file_lines(spark, source, encoding),
    )
    return section(tag_sections(lines), *sections) if sections else tag_sections(lines)


def section(lines: DataFrame, *section_names: str) -> DataFrame:
    return lines.filter(F.col("section_name").isin(*section_names))


def network_sections(
    spark: SparkSession, source: str, encoding: str = UTF8
) -> DataFrame:
    """Return each data line with its section name and field count."""
    return (
        load_sections(spark, source, encoding)
        .withColumn("field_count", F.size("fields"))
        .drop("fields")
    )


def parse_water_nodes(lines: DataFrame) -> DataFrame:
    """Parse junctions, tanks and reservoirs into `node_id`, `node_kind` and `level`, excluding helper nodes."""
    nodes = section(lines, *NODE_SECTIONS).select(
        F.get("fields", 0).alias("node_id"),
        F.btrim("section_name", F.lit("[]")).alias("node_kind"),
        parse_decimal(F.get("fields", 1)).alias("level"),
    )
    return nodes.filter(~F.col("node_id").startswith(HELPER_NODE_PREFIX)).distinct()


def parse_water_links(lines: DataFrame, section_name: str) -> DataFrame:
    links = section(lines, section_name).filter("size(fields) >= 3")
    return links.selectExpr(
        "get(fields, 0) AS link_id", "get(fields, 1) AS src", "get(fields, 2) AS dst"
    )


def isolation_valves(
    pipes: DataFrame, valves: DataFrame, queries: DataFrame
) -> DataFrame:
    """Return the sorted `valves` incident to each queried pipe's segment, skipping IDs that are not pipes.

    A segment is a connected component of the pipe graph; a duplicated `link_id` can belong to several. The valve
    list is computed once per distinct set of segments, regardless of how many queried pipes share it.
    """
    segments = component_roots(pipes).toDF("src", "segment")
    queried = lookup_join(
        lookup_join(pipes, queries.distinct(), ["link_id"], "left_semi"),
        segments,
        ["src"],
        "inner",
    )
    areas = checkpoint(
        queried.groupBy("link_id").agg(
            F.sort_array(F.collect_set("segment")).alias("area")
        )
    )
    area_segments = (
        areas.select("area").distinct().withColumn("segment", F.explode("area"))
    )
    endpoints = lookup_join(
        valves.selectExpr("link_id", "explode(array(src, dst)) AS src"),
        segments,
        ["src"],
        "inner",
    )
    incident_valves = lookup_join(endpoints, area_segments, ["segment"], "inner")
    valves_by_area = incident_valves.groupBy("area").agg(
        F.sort_array(F.collect_set("link_id")).alias("valves")
    )
    return lookup_join(areas, valves_by_area, ["area"]).selectExpr(
        "link_id", "coalesce(valves, array()) AS valves"
    )


def water_isolation_valves(
    spark: SparkSession, source: str, output: str | None = None, encoding: str = UTF8
) -> DataFrame:
    """Find the valves that must be closed to isolate each pipe listed under `[Pipe Queries]`.

    With `output`, writes the result, the network's nodes, and the queried IDs that do not match a pipe.
    """
    sections = (
        "[PIPES]",
        "[VALVES]",
        "[Pipe Queries]",
        *(NODE_SECTIONS if output else ()),
    )
    lines = checkpoint(
        load_sections(spark, source, encoding, sections).select(
            "section_name", "fields"
        )
    )
    pipes = parse_water_links(lines, "[PIPES]")
    queries = section(lines, "[Pipe Queries]").selectExpr("fields[0] AS link_id")
    valves_by_pipe = isolation_valves(
        pipes, parse_water_links(lines, "[VALVES]"), queries
    ).selectExpr(
        "link_id AS pipe_id",
        "bigint(size(valves)) AS valve_count",
        "array_join(valves, ', ') AS valves",
    )
    if output:
        valves_by_pipe = checkpoint(valves_by_pipe)
        unmatched = queries.subtract(pipes.select("link_id").distinct())
        write_reports(
            output,
            isolation_valves=valves_by_pipe,
            nodes=parse_water_nodes(lines),
            unknown_pipes=unmatched,
        )
    return valves_by_pipe


def _parse_max_cost_per_key(
    lines: DataFrame, section_name: str, key_cols: Sequence[str], cost_col: str
) -> DataFrame:
    """Parse a section's integer fields as `key_cols` followed by `cost_col`, keeping the maximum cost per key."""
    int_cols = [
        parse_integer(F.get("fields", i)).alias(col)
        for i, col in enumerate([*key_cols, cost_col])
    ]
    parsed = (
        section(lines, section_name)
        .filter(F.size("fields") == len(int_cols))
        .select(*int_cols)
        .dropna()
    )
    return parsed.groupBy(*key_cols).agg(F.max(cost_col).alias(cost_col))


def plan_critical_path(
    spark: SparkSession, source: str, output: str | None = None, encoding: str = UTF8
) -> DataFrame:
    """Compute each task's dependency level, critical path cost and predecessor from `[Tasks]` and `[Links]`.

    Tasks in or downstream of a cycle are marked `blocked`. Their count is logged as a warning and, with `output`,
    their IDs are written to a report.
    """
    lines = checkpoint(
        load_sections(spark, source, encoding, ("[Tasks]", "[Links]")).select(
            "section_name", "fields"
        )
    )
    tasks = _parse_max_cost_per_key(lines, "[Tasks]", ["id"], "cost")
    links = checkpoint(
        filter_edges_by_vertices(
            _parse_max_cost_per_key(lines, "[Links]", ["src", "dst"], "weight"), tasks
        )
    )
    schedule = critical_path(tasks, links).selectExpr(
        "id AS task_id",
        "level IS NULL AS blocked",
        "int(level) AS task_level",
        "total AS critical_cost",
        "predecessor AS previous_task",
    )
    blocked_tasks = schedule.filter("blocked").select("task_id")
    if blocked_count := blocked_tasks.count():
        logger.warning(
            "%d tasks cannot be scheduled because they depend on a cycle.",
            blocked_count,
        )
    if output:
        write_reports(output, blocked_tasks=blocked_tasks)
    return schedule
