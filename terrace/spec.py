"""Table specifications, which hold all the entity-specific configuration used by the operators."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

OPERATION = "operation"
INSERT_CODE = "I"
UPDATE_CODE = "U"
DELETE_CODE = "D"
OPERATION_CODES = (INSERT_CODE, UPDATE_CODE, DELETE_CODE)

# Columns that mark soft-deleted rows.
IS_DELETED = "is_deleted"
DELETED_AT = "deleted_at"

# Metadata columns added at ingestion. Rows in a table with the same record_id are duplicates.
RECORD_ID = "record_id"
BATCH_DATE = "batch_date"
ARRIVAL_COLUMNS = (RECORD_ID, "file_id", "line_no")


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and the rules for validating, standardising and ranking its raw rows.

    Attributes:
        columns: Name and SQL type of each stored column, in order.
        keys: Business key columns. Rows with a null in any of them are invalid.
        order: Ordering column; the highest value marks the latest row per key. Nulls rank lowest.
        ties: Tie-breaker columns for rows with the same ``order``; the highest value is kept.
        required: Non-key columns that must not be null. Delete records may omit them.
        trim: Columns to trim of leading and trailing spaces (U+0020 only).
        upper: Columns to convert to upper case.
        blank_is_null: Whether an empty or all-space required value counts as missing.
    """

    columns: Mapping[str, str]
    keys: tuple[str, ...]
    order: str
    ties: tuple[str, ...] = ARRIVAL_COLUMNS
    required: tuple[str, ...] = ()
    trim: tuple[str, ...] = ()
    upper: tuple[str, ...] = ()
    blank_is_null: bool = False

    def __post_init__(self) -> None:
        referenced_columns = {
            *self.keys,
            self.order,
            *self.required,
            *self.trim,
            *self.upper,
        }
        if unknown_columns := referenced_columns - set(self.columns):
            raise ValueError(
                f"not columns of the table: {', '.join(sorted(unknown_columns))}"
            )
        if not self.keys:
            raise ValueError("a table needs at least one key column")

    @property
    def is_change_feed(self) -> bool:
        return OPERATION in self.columns

    @property
    def attributes(self) -> list[str]:
        """The attribute columns: all except the key, ordering and operation columns."""
        return [
            name
            for name in self.columns
            if name not in (*self.keys, self.order, OPERATION)
        ]

    @property
    def changes(self) -> "TableSpec":
        """The spec for this table's change feed: the same columns plus an operation code."""
        if self.is_change_feed:
            return self
        return replace(
            self,
            columns={**self.columns, OPERATION: "string"},
            trim=(*self.trim, OPERATION),
            upper=(*self.upper, OPERATION),
        )

    def ranking(self, available_columns: Collection[str]) -> list[str]:
        """Return the sort columns for ranking rows within a key, given the input's columns.

        If the input has no tie-breaker columns, ties are broken by the remaining data columns, so
        the result is deterministic regardless of partitioning.
        """
        tie_breakers = [name for name in self.ties if name in available_columns]
        data_columns = [
            name for name in self.columns if name not in (*self.keys, self.order)
        ]
        return [self.order, *(tie_breakers or data_columns)]
