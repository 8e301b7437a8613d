"""Table schemas and the constraints on the app's three entities."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOL = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of the base schemas, followed by the columns given as keyword arguments."""
    base_fields = [column for schema in base_schemas for column in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True, eq=False)
class Entity:
    """An app entity's schema and the constraints that the app database enforces on it."""

    name: str
    schema: StructType
    label: str
    """The column that holds the record's display name."""
    created: str
    """The column that holds the record's creation timestamp."""
    max_lengths: Mapping[str, int]
    optional: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    """Columns other than ``id`` that have a unique constraint."""
    parents: Mapping[str, "Entity"] = field(default_factory=dict)
    """Foreign key columns, each mapped to the entity whose ``id`` it references."""

    @property
    def table(self) -> str:
        return f"app_{self.name}s"

    @property
    def staged_table(self) -> str:
        return f"staged_{self.name}s"

    @property
    def quarantine_table(self) -> str:
        return f"quarantined_{self.name}s"

    @property
    def required(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.optional]


USER = Entity(
    name="user",
    schema=columns(
        id=LONG,
        user_name=TEXT,
        email=TEXT,
        password_hash=TEXT,
        registration_dt=TIMESTAMP,
        last_login_dt=TIMESTAMP,
        is_admin=BOOL,
    ),
    label="user_name",
    created="registration_dt",
    max_lengths={"user_name": 64, "email": 64, "password_hash": 128},
    unique=("user_name", "email"),
)
LIST = Entity(
    name="list",
    schema=columns(id=LONG, title=TEXT, created_at=TIMESTAMP, creator_id=LONG),
    label="title",
    created="created_at",
    max_lengths={"title": 64},
    parents={"creator_id": USER},
)
TODO = Entity(
    name="todo",
    schema=columns(
        id=LONG,
        description=TEXT,
        created_at=TIMESTAMP,
        finished_at=TIMESTAMP,
        is_finished=BOOL,
        creator_id=LONG,
        list_id=LONG,
    ),
    label="description",
    created="created_at",
    max_lengths={"description": 255},
    optional=("finished_at",),
    parents={"creator_id": USER, "list_id": LIST},
)

# In dependency order: parent entities must be loaded before their children.
ENTITIES = (USER, LIST, TODO)

# The app database stores ids as 32-bit integers; the warehouse uses 64-bit integers.
APP_ID_RANGE = (-(2**31), 2**31 - 1)

DAILY_MART_SCHEMA = columns(
    user_id=LONG,
    registration_dt=TIMESTAMP,
    date=DATE,
    todo_count=LONG,
    list_count=LONG,
    finished_count=LONG,
)
USER_DIMENSION_SCHEMA = columns(
    user_id=LONG,
    registration_dt=TIMESTAMP,
    last_login_date=DATE,
    total_todo=LONG,
    total_list=LONG,
    total_finished_todo=LONG,
)

_CHANGE_SCHEMA = columns(
    change_id=LONG, op=TEXT, changed_at=TIMESTAMP, arrived_at=TIMESTAMP
)
_STAGED = columns(row_no=LONG, batch_id=LONG)
_CSV_LINE = columns(line_id=LONG, file_name=TEXT, line=TEXT)

TABLES: Mapping[str, StructType] = {
    **{entity.table: entity.schema for entity in ENTITIES},
    **{entity.staged_table: columns(_STAGED, entity.schema) for entity in ENTITIES},
    **{
        entity.quarantine_table: columns(_STAGED, entity.schema, outcome=TEXT)
        for entity in ENTITIES
    },
    "user_changes": columns(_CHANGE_SCHEMA, USER.schema),
    "todo_changes": columns(_CHANGE_SCHEMA, TODO.schema),
    "user_csv_lines": _CSV_LINE,
    "list_csv_lines": _CSV_LINE,
}
