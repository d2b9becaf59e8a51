"""Test helpers for comparing results, reading reports and building small inputs."""

import csv
import hashlib
import math
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sievelab.runtime import create_small_table


def run_sql(directory: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for path in Path(directory).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-double columns first, to keep the order stable under rounding errors."""

    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    double_mask = ["double" in str(field.type) for field in table.schema]
    records = [
        tuple(map(strip_timezone, row)) for row in zip(*table.to_pydict().values())
    ]
    return sorted(
        records,
        key=lambda row: (
            [repr(v) for v, is_double in zip(row, double_mask) if not is_double],
            repr(row),
        ),
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def to_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return (
        pdf.sort_values(list(sort_columns), ignore_index=True) if sort_columns else pdf
    )


def read_stored_table(directory: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{directory}/{name}.parquet")


def digest(key: int) -> str:
    return hashlib.md5(f"42:{key}".encode()).hexdigest()


def draw(key: int) -> float:
    return int(digest(key)[:8], 16) / 2**32


def read_numeric_lines(
    directory: str, name: str, sep: str | None, num_fields: int
) -> pd.DataFrame:
    """Parse the lines of a table that contain exactly `num_fields` finite numbers, indexed by `line_id`."""
    lines = (
        read_stored_table(directory, name)
        .set_index("line_id")
        .raw_line.sort_index()
        .str.split(sep)
    )
    lines = lines[lines.str.len() == num_fields]
    numbers = pd.DataFrame(lines.tolist(), lines.index).apply(
        pd.to_numeric, errors="coerce"
    )
    return numbers[np.isfinite(numbers).all(axis=1)]


def principal_axes(matrix: np.ndarray, k: int) -> np.ndarray:
    axes = np.linalg.eigh(matrix)[1][:, ::-1][:, :k]
    return axes * [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T]


def read_report(directory: Path | str, sep: str = "\t") -> list[dict[str, str]]:
    """Read the records from all delimited part files under a directory."""
    records = []
    for path in sorted(Path(directory).rglob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file, delimiter=sep)
    return records


def write_table(directory: Path, name: str, schema: str, records: list[tuple]) -> str:
    """Write records to `directory/name.parquet` and return the directory for use as a job's source."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in records], to_arrow_schema(struct)
    )
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def write_files(
    directory: Path, contents: dict[str, str], encoding: str = "utf-8"
) -> str:
    for name, text in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode(encoding))
    return str(directory)


def make_points_df(spark, points: np.ndarray, ids=None) -> DataFrame:
    ids = range(len(points)) if ids is None else map(int, ids)
    return create_small_table(
        spark, zip(ids, points.tolist()), "id bigint, point array<double>"
    )


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    return np.sqrt(sum((column[:, None] - column) ** 2 for column in points.T))


def roc_area(labels, scores) -> float:
    """Compute ROC AUC by brute force, as the fraction of correctly ranked positive-negative pairs."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    negatives = scores[labels == 0]
    return (
        np.mean([np.sign(score - negatives).mean() for score in scores[labels == 1]])
        + 1
    ) / 2


def mean_log_loss(labels, probabilities) -> float:
    return -np.log(
        np.where(np.asarray(labels) == 1, probabilities, 1 - probabilities)
    ).mean()


def reference_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit L2 logistic regression with Newton's method; return the coefficients (intercept first) and Hessian."""
    design = np.column_stack([np.ones(len(features)), features])
    ridge = np.diag([0.0] + [penalty] * features.shape[1])
    coefs = np.zeros(design.shape[1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design @ coefs))
        hessian = design.T * (probabilities * (1 - probabilities)) @ design + ridge
        coefs -= np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + ridge @ coefs
        )
    return coefs, hessian


def reference_lasso(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    sample_weights: np.ndarray | float = 1.0,
    steps: int = 6_000,
) -> np.ndarray:
    """Minimise the summed, weighted log loss plus an L1 penalty with FISTA; return the intercept and coefficients."""
    means = features.mean(axis=0)
    design = np.column_stack([np.ones(len(features)), features - means])
    step_size = 4 / np.linalg.eigvalsh((design.T * sample_weights) @ design)[-1]
    thresholds = step_size * penalty * (np.arange(design.shape[1]) > 0)
    coefs = np.zeros(design.shape[1])
    lookahead, momentum_steps = coefs, 0
    for _ in range(steps):
        new_coefs = lookahead - step_size * design.T @ (
            sample_weights * (1 / (1 + np.exp(-design @ lookahead)) - labels)
        )
        new_coefs -= np.clip(new_coefs, -thresholds, thresholds)
        momentum_steps = (
            0
            if (lookahead - new_coefs) @ (new_coefs - coefs) > 0
            else momentum_steps + 1
        )
        coefs, lookahead = new_coefs, new_coefs + momentum_steps / (
            momentum_steps + 3
        ) * (new_coefs - coefs)
    return np.append(coefs[0] - means @ coefs[1:], coefs[1:])


def reference_density_clusters(
    distances: np.ndarray, radius: float, min_points: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the DBSCAN core mask and cluster labels, using BFS over the full neighbour matrix in row order."""
    adjacency = distances <= radius
    is_core = adjacency.sum(axis=1) >= min_points
    labels = np.zeros(len(adjacency), int)
    for start in np.flatnonzero(is_core):
        if not labels[start]:
            cluster_id = labels.max() + 1
            frontier = np.arange(len(adjacency)) == start
            while frontier.any():
                labels[frontier] = cluster_id
                frontier = adjacency[frontier & is_core].any(axis=0) & (labels == 0)
    return is_core, labels
