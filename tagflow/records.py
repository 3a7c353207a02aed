"""Record schemas for the input and output topics."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


class Field(NamedTuple):
    """A required field: its table column name, its name in JSON and Avro, and its data type.

    A field containing nested records also has a ``wire_type``, which uses their wire names.
    """

    column: str
    wire_name: str
    type: DataType
    wire_type: DataType | None = None


@dataclass(frozen=True)
class Layout:
    """A record schema: its fields in serialization order and its schema registry id."""

    schema_id: int
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def values(self) -> list[str]:
        """All column names except the first, which is the record key."""
        return self.columns[1:]

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(field.column, field.type) for field in self.fields]
        )

    @property
    def wire_struct(self) -> StructType:
        """Like ``struct``, but with wire names at every nesting level."""
        return StructType(
            [StructField(f.wire_name, f.wire_type or f.type) for f in self.fields]
        )

    def under(self, schema_id: int) -> "Layout":
        """Return a copy of this layout with the schema id registered by another deployment."""
        return Layout(schema_id, self.fields)

    def extended(self, schema_id: int, extra_schema: StructType) -> "Layout":
        """Return a new schema version with the fields of ``extra_schema`` appended."""
        extra_fields = [
            Field(field.name, field.name, field.dataType) for field in extra_schema
        ]
        return Layout(schema_id, (*self.fields, *extra_fields))

    def ddl(self, *columns: str) -> str:
        """Return a DDL schema string for the given columns, or for all columns by default."""
        column_types = {
            field.column: field.type.simpleString() for field in self.fields
        }
        return ", ".join(
            f"{column} {column_types[column]}" for column in columns or column_types
        )


# Field names and field order are a contract with the topics' producers and consumers. The schema ids
# are defaults; jobs accept deployment-specific ids as parameters.
MERCHANT = Layout(
    11,
    (
        Field("id", "id", LongType()),
        Field("cod_ec", "CodEc", LongType()),
        Field("tipo_ec", "tipoEC", StringType()),
        Field("liberado_operacao", "liberadoOperacao", IntegerType()),
        Field("cod_grupo_ec", "codGrupoEc", LongType()),
    ),
)

TAG = Layout(
    12,
    (
        Field("id", "id", LongType()),
        Field("tipo_ident", "tipoIdent", StringType()),
        Field("data_alteracao", "dataAlteracao", StringType()),
        Field("placa", "placa", StringType()),
        Field("ativo", "ativo", BooleanType()),
        Field("bloqueio_temp", "bloqueioTemp", BooleanType()),
        Field("bloqueio_saldo", "bloqueioSaldo", BooleanType()),
        Field("cod_grupo_ec", "codGrupoEc", LongType()),
    ),
)

ROSTER = Layout(
    13,
    (
        Field("cod_grupo_ec", "codGrupoEc", LongType()),
        Field(
            "ecs", "Ecs", ArrayType(MERCHANT.struct), ArrayType(MERCHANT.wire_struct)
        ),
    ),
)

TAG_WITH_ROSTER = Layout(
    14,
    (
        Field("id", "id", LongType()),
        Field("identificador", "Identificador", TAG.struct, TAG.wire_struct),
        Field(
            "ecs", "Ecs", ArrayType(MERCHANT.struct), ArrayType(MERCHANT.wire_struct)
        ),
    ),
)

STATUS = Layout(
    15,
    (
        Field("id", "id", LongType()),
        Field("cod_ec", "CodEc", LongType()),
        Field("id_ident", "idIdent", LongType()),
        Field("tipo_ident", "tipoIdent", StringType()),
        Field("data_alteracao", "dataAlteracao", StringType()),
        Field("placa", "placa", StringType()),
        Field("ativo", "ativo", BooleanType()),
        Field("bloqueado", "bloqueado", BooleanType()),
    ),
)

LAYOUTS = {
    "merchant": MERCHANT,
    "tag": TAG,
    "roster": ROSTER,
    "tag_with_roster": TAG_WITH_ROSTER,
    "status": STATUS,
}

# Join key between tags and merchants.
GROUP_KEY = "cod_grupo_ec"
