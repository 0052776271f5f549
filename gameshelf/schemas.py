"""Table schemas, each defined as a mapping from column name to Spark type."""

Columns = dict[str, str]

HARVEST_RUNS: Columns = {
    "run_id": "BIGINT",
    "base_url": "STRING",
    "first_page": "INT",
    "page_size": "INT",
    "started_at": "TIMESTAMP",
}

PAGE_RESPONSES: Columns = {
    "response_id": "BIGINT",
    "run_id": "BIGINT",
    "page": "INT",
    "status": "INT",
    "fetched_at": "TIMESTAMP",
    "body": "STRING",
}

DETAIL_RESPONSES: Columns = {
    "response_id": "BIGINT",
    "run_id": "BIGINT",
    "request_id": "BIGINT",
    "status": "INT",
    "fetched_at": "TIMESTAMP",
    "body": "STRING",
}

SNAPSHOT_FILES: Columns = {
    "file_id": "BIGINT",
    "file_name": "STRING",
    "saved_at": "TIMESTAMP",
    "content": "STRING",
}

# The eleven fields retained from the service's game record.
RECORD: Columns = {
    "id": "BIGINT",
    "slug": "STRING",
    "name": "STRING",
    "released": "STRING",
    "background_image": "STRING",
    "rating": "DOUBLE",
    "metacritic": "BIGINT",
    "playtime": "BIGINT",
    "parent_platforms": "ARRAY<STRUCT<platform: STRUCT<name: STRING>>>",
    "genres": "ARRAY<STRUCT<name: STRING>>",
    "description": "STRING",
}

# The twelve columns of the catalog table.
GAMES: Columns = {
    "id": "BIGINT",
    "slug": "STRING",
    "name": "STRING",
    "datereleased": "STRING",
    "yearreleased": "STRING",
    "background_image": "STRING",
    "rating": "DOUBLE",
    "metacritic": "BIGINT",
    "playtime": "BIGINT",
    "platforms": "STRING",
    "genres": "STRING",
    "description": "STRING",
}

# Columns that identify a record's position in a harvest or a snapshot.
ENTRY_POSITION: Columns = {"run_id": "BIGINT", "page": "INT", "pos": "INT"}
SNAPSHOT_POSITION: Columns = {"snapshot_id": "BIGINT", "pos": "INT"}

SNAPSHOT_RECORDS: Columns = SNAPSHOT_POSITION | {"saved_at": "TIMESTAMP"} | RECORD

# Tables are unordered, so these sort keys define "earlier" and "later".
RESPONSE_ORDER = ("fetched_at", "response_id")
RUN_ORDER = ("started_at", "run_id")
ENTRY_ORDER = (*RUN_ORDER, "page", "pos")
RECORD_ORDER = ("saved_at", "snapshot_id", "pos")
FILE_RECORD_ORDER = ("saved_at", "file_id", "pos")


def to_ddl(columns: Columns) -> str:
    """Return the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def to_struct_ddl(columns: Columns) -> str:
    """Return the DDL type of a struct with these columns as its fields."""
    return f"STRUCT<{to_ddl(columns)}>"
