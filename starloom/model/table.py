"""Table definitions: columns, types and the constraints that loads must satisfy."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``length`` is in code points. ``references`` names the parent table of a foreign key, and
    ``parent_column`` the referenced column, which defaults to the same name. ``serial`` values are
    generated at load time. ``default`` is used when a writer omits the column.
    """

    name: str
    type: str = "string"
    required: bool = False
    length: int | None = None
    references: str | None = None
    parent_column: str | None = None
    serial: bool = False
    default: bool | int | None = None

    @property
    def parent_key(self) -> str:
        return self.parent_column or self.name


def text(name: str, length: int | None = None, *, required: bool = False) -> Field:
    return Field(name, "string", required, length)


def serial(name: str) -> Field:
    return Field(name, "bigint", required=True, serial=True)


def foreign_key(
    name: str, parent_table: str, parent_column: str | None = None
) -> Field:
    return Field(
        name,
        "bigint",
        required=True,
        references=parent_table,
        parent_column=parent_column,
    )


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    Rows from different systems are matched on the ``natural_key`` column. When files are
    rewritten, rows are separated by their ``clustered_by`` values. A table clustered by date is
    also loaded in date order, so that date range filters can skip files.
    """

    name: str
    fields: tuple[Field, ...]
    natural_key: str | None = None
    clustered_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def serials(self) -> list[str]:
        return [field.name for field in self.fields if field.serial]

    @property
    def key(self) -> str | None:
        """The primary key: the first column if it is serial, otherwise None."""
        return self.fields[0].name if self.fields[0].serial else None

    @property
    def attributes(self) -> list[str]:
        """The names of all non-serial columns."""
        return [field.name for field in self.fields if not field.serial]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.references]

    @property
    def date_column(self) -> str | None:
        return next(
            (name for name in self.clustered_by if self.type_of(name) == "date"), None
        )

    def type_of(self, name: str) -> str:
        return self.fields[self.columns.index(name)].type

    def without_lengths(self) -> Table:
        return replace(
            self, fields=tuple(replace(field, length=None) for field in self.fields)
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to this schema by name, filling missing optional columns with defaults."""
        input_columns = set(df.columns)
        return df.selectExpr(
            [self._value(field, input_columns) for field in self.fields]
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        nulls = [f"CAST(NULL AS {field.type}) AS {field.name}" for field in self.fields]
        return spark.sql(f"SELECT {', '.join(nulls)} LIMIT 0")

    def _value(self, field: Field, input_columns: set[str]) -> str:
        value = field.name if field.name in input_columns else field.default
        if value is None and field.required:
            raise ValueError(f"{self.name} needs a column {field.name}")
        return f"CAST({'NULL' if value is None else value} AS {field.type}) AS {field.name}"
