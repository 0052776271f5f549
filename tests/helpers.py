"""Helpers for building small input tables and comparing results."""

import io
import json
import math
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col

from gameshelf.schemas import RECORD
from gameshelf.sources.tables import INPUT_TABLES, table_path
from gameshelf.statements import build_statement

START_TIME = datetime(2025, 3, 1, 23, 50, tzinfo=UTC)
SECTION_URL = "https://catalog.example/a/"

_NAME_STRUCT = pa.struct([("name", pa.string())])
_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    RECORD["parent_platforms"]: pa.list_(pa.struct([("platform", _NAME_STRUCT)])),
    RECORD["genres"]: pa.list_(_NAME_STRUCT),
}
_serial = count(1)


def timestamp_at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def _serialize_body(body):
    return body if body is None or isinstance(body, str) else json.dumps(body)


def run(run_id, first_page=1, base_url=SECTION_URL, page_size=20, started=0):
    return {
        "run_id": run_id,
        "base_url": base_url,
        "first_page": first_page,
        "page_size": page_size,
        "started_at": timestamp_at(started),
    }


def make_listing(*ids):
    return {"results": [{"id": game_id} for game_id in ids]}


def _make_response(run_id, body, status, when):
    return {
        "response_id": next(_serial),
        "run_id": run_id,
        "status": status,
        "fetched_at": timestamp_at(when),
        "body": _serialize_body(body),
    }


def page(run_id, page_number, body, status=200, when=0):
    return _make_response(run_id, body, status, when) | {"page": page_number}


def make_detail_response(run_id, request_id, body, status=200, when=0):
    return _make_response(run_id, body, status, when) | {"request_id": request_id}


def make_snapshot_file(file_id, content, when=0):
    return {
        "file_id": file_id,
        "file_name": f"{file_id}.json",
        "saved_at": timestamp_at(when),
        "content": _serialize_body(content),
    }


def make_record(snapshot_id, pos, game_id, when=0, **fields):
    return {
        "snapshot_id": snapshot_id,
        "pos": pos,
        "saved_at": timestamp_at(when),
        "id": game_id,
    } | fields


def make_game(game_id, **columns):
    return {"id": game_id} | columns


def append_input_file(data_dir, name, rows):
    """Append ``rows`` to an input table as a new Parquet file."""
    table_dir = Path(table_path(data_dir, name))
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in INPUT_TABLES[name].items()
        ]
    )
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"{next(_serial):06d}.parquet"
    )


def write_tables(data_dir, **tables):
    """Write all input tables, leaving any not given in ``tables`` empty."""
    for name in INPUT_TABLES:
        append_input_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_duckdb_query(sql, data_dir):
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df, *columns):
    """Collect the rows of ``df`` as a sorted list of tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(tuple(row.values()) for row in table.to_pylist())


def sort_rows(rows):
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value):
    if isinstance(value, float):
        return (1, "") if math.isnan(value) else (2, float(f"{value:.9g}"))
    if isinstance(value, list | dict):
        return (2, repr(value))
    return (0, "") if value is None else (2, value)


def _values_equal(one, other):
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_statement(df, name, data_dir):
    assert_matches_sql(df, build_statement(name), data_dir)


def assert_matches_sql(df, sql, data_dir):
    expected = run_duckdb_query(sql, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(
        collect_sorted_rows(df), (tuple(row.values()) for row in expected.to_pylist())
    )


def evaluate_column_function(spark, function, values, data_type="STRING"):
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(values)), f"place INT, value {data_type}")
    return [
        result
        for _, result in collect_sorted_rows(df.select("place", function(col("value"))))
    ]


def list_data_files(directory):
    return sorted(Path(directory).rglob("part-*"))


def read_text_output(directory):
    return "".join(path.read_bytes().decode() for path in list_data_files(directory))


def read_table_output(directory, *columns):
    rows = pq.read_table(directory, columns=list(columns)).to_pylist()
    return sort_rows(tuple(row.values()) for row in rows)


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]
