import pytest

from sievelab.cli import main
from sievelab.plans import networks, transit
from sievelab.sources.readers import LATIN1
from tests.support import read_report, rows, write_files

# Synthetic test data, including the malformed lines.
MAPS = {
    "north.txt": "[Vertices]\n001 Gare\n2 Pré  Vert\n3 Pré  Vert\nx Bad\n9\n[Edges]\n1 2 60\n1 2 50.0\n1 3 50\n2 2 5\n",
    "south.txt": "[Vertices]\r\n4 Quai\r\n5 Île\r\n[Edges]\r\n3 4 10\r\n2 4 10\r\n5 4 1\r\n4 5 0\r\n4 77 1\r\n4 5\r\n",
}
WATER_NETWORK = """[JUNCTIONS]
 a 1
 NV1 2
[TANKS]
 t 9
[PIPES]
 p1 a NV1 100 ;
 p2 NV1 b
 p3 c d
 p4 y z
 twice d e
 twice t u
 short a
[VALVES]
 v2 b c
 v10 t a
 v3 a b
[Pipe Queries]
p1
p1 again
p4
twice
short
"""
PROJECT_PLAN = "[Tasks]\n1 5\n2 1\n2 3\n3 2\n4 1\n5 1\n6 x\n[Links]\n1 3 1\n2 3 3\n4 4 0\n4 5 1\n3 6 1\n"


@pytest.fixture
def maps(tmp_path) -> str:
    return write_files(tmp_path / "maps", MAPS, "latin-1")


def test_routes_from_latin1_maps_to_named_destinations(spark, maps, output):
    options = [
        "--origin",
        "Gare",
        "--destinations",
        "Quai",
        "Île",
        "Nulle Part",
        "--encoding",
        LATIN1,
    ]
    assert main(["transit_route", maps, "--output", output, *options]) == 0
    stops = [
        (row["stop_id"], row["stop_name"], row["cost"])
        for row in read_report(f"{output}/routes")
    ]
    assert stops == [
        ("1", "Gare", "0.0"),
        ("2", "Pré  Vert", "50.0"),
        ("4", "Quai", "60.0"),
    ]
    failure_reasons = {
        row["destination"]: row["problem"] for row in read_report(f"{output}/unrouted")
    }
    assert failure_reasons == {"Île": "unreachable", "Nulle Part": "unknown"}


def test_rejected_map_lines_are_quarantined_with_reason(spark, maps, output):
    assert rows(transit.transit_graph_load(spark, maps, output, LATIN1))[0] == (
        1,
        "Gare",
        1,
        [2, 3],
        [50.0, 50.0],
    )
    assert {
        row["line_text"]: row["reason"] for row in read_report(f"{output}/quarantine")
    } == {
        "x Bad": "bad id",
        "9": "no name",
        "2 2 5": "link to itself",
        "4 5 0": "bad seconds",
        "4 77 1": "unknown stop",
        "4 5": "not three fields",
    }
    assert [
        spark.read.parquet(f"{output}/{table}").count() for table in ("stops", "links")
    ] == [5, 5]


def test_reachability_reports_unreachable_one_way_station(spark, maps, output):
    stations = transit.transit_station_reachability(spark, maps, output, "Gare", LATIN1)
    assert rows(stations.drop("station_name")) == [
        (1, 1, 1, 0),
        (2, 2, 1, 1),
        (4, 1, 0, 2),
        (5, 1, 1, None),
    ]
    assert read_report(output) == [
        {"stations": "4", "reached": "3", "all_reached": "false"}
    ]


def test_valves_isolate_entire_pipe_segment(spark, tmp_path, output):
    valves_df = networks.water_isolation_valves(
        spark, write_files(tmp_path / "in", {"town.inp": WATER_NETWORK}), output
    )
    assert rows(valves_df) == [
        ("p1", 3, "v10, v2, v3"),
        ("p4", 0, ""),
        ("twice", 2, "v10, v2"),
    ]
    assert len(read_report(f"{output}/isolation_valves")) == 3
    assert read_report(f"{output}/unknown_pipes") == [{"link_id": "short"}]
    assert {row["node_id"] for row in read_report(f"{output}/nodes")} == {"a", "t"}


def test_cycles_block_tasks_and_are_reported(spark, tmp_path, output, caplog):
    schedule = networks.plan_critical_path(
        spark, write_files(tmp_path / "in", {"plan.txt": PROJECT_PLAN}), output
    )
    blocked = [(task, True, None, None, None) for task in (4, 5)]
    assert rows(schedule) == [
        (1, False, 0, 5, None),
        (2, False, 0, 3, None),
        (3, False, 1, 8, 1),
        *blocked,
    ]
    assert (
        "2 tasks cannot be scheduled" in caplog.text and len(read_report(output)) == 2
    )
