"""Declared schemas for streaming inputs and inputs with fixed columns."""

_EVENT_CUBE_SCHEMA = {
    "state": "string",
    "date": "string",
    "sex": "string",
    "ethnicity": "string",
    "abs": "double",
    "district": "string",
}

SCHEMAS = {
    "population": {
        "state": "string",
        "date": "string",
        "sex": "string",
        "age": "string",
        "ethnicity": "string",
        "population": "double",
        "district": "string",
    },
    "births": _EVENT_CUBE_SCHEMA,
    "deaths": _EVENT_CUBE_SCHEMA,
    "targets": {"state": "string", "list_order": "long"},
    "aliases": {"alias_name": "string", "state": "string"},
    "revisions": {
        "revision_id": "long",
        "issued_at": "timestamp_ntz",
        "dataset": "string",
        **_EVENT_CUBE_SCHEMA,
        "withdrawn": "boolean",
    },
    "deliveries": {
        "file_id": "long",
        "dataset": "string",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "content": "binary",
    },
}


def get_schema_ddl(name: str) -> str:
    """Return the schema of the input ``name`` as a DDL string for Spark's readers."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[name].items()
    )
