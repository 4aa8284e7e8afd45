"""Schema definitions for every table: column names, types, maximum string lengths and not-null constraints."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Field:
    """A column definition. `width` is the maximum string length in code points; `added_later` columns may be absent."""

    name: str
    type: DataType = StringType()
    width: int | None = None
    required: bool = False
    added_later: bool = False

    @property
    def is_text(self) -> bool:
        return isinstance(self.type, StringType)


@dataclass(frozen=True)
class TableSpec:
    """A table's name and column definitions."""

    name: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """The full schema. All columns are nullable because constraints are enforced by the load jobs, not by Parquet."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def initial_schema(self) -> StructType:
        """The schema at table creation, which excludes `added_later` columns."""
        return StructType(
            [
                StructField(field.name, field.type)
                for field in self.fields
                if not field.added_later
            ]
        )


# The business columns of an invoice line, in ERP extract order, with their Silver and Gold types.
BUSINESS_FIELDS = (
    Field("chassis_serial_number", width=17, required=True),
    Field("invoice_number", width=9, required=True),
    Field("issuance_date", DateType(), required=True),
    Field("material", width=12),
    Field("description", width=50),
    Field("descricao_do_produto", width=255),
    Field("descricao_da_cor", width=50),
    Field("manufacturing_year", ShortType()),
    Field("model_year", ShortType()),
    Field("total_amount", DecimalType(15, 2)),
    Field("sold_to_party_code", width=20),
    Field("sold_to_party_cnpj", width=14),
    Field("sold_to_party_name", width=100),
    Field("sold_to_party_state", width=2),
    Field("ship_to_party_code", width=20),
    Field("ship_to_party_cnpj", width=14),
    Field("ship_to_party_name", width=100),
    Field("ship_to_party_state", width=2),
    Field("payment_condition", width=10),
    Field("chave_de_acesso", width=44, required=True),
    Field("ncm", width=10),
    Field("cfop", width=10),
    Field("plant_code", width=10),
    Field("company_code", width=12),
    Field("division", width=5),
    Field("sap_document", width=10),
    Field("sales_order_number", width=10),
    Field("invoice_series", width=8),
    Field("no_do_motor", width=20),
    Field("codigo_da_cor", width=10),
    Field("potencia_motor", ShortType()),
    Field("cap_trac_max", DecimalType(6, 3)),
    Field("cilindradas_cc", ShortType()),
    Field("distancia_entre_eixo", ShortType()),
    Field("peso_liquido_ton", DecimalType(6, 3)),
    Field("peso_bruto_ton", DecimalType(6, 3)),
    Field("tipo_de_veiculo", width=20),
    Field("especie_do_veiculo", width=20),
    Field("tipo_do_combustivel", width=2),
    Field("tipo_de_pintura", width=10),
    Field("condicao_do_veiculo", width=1),
    Field("cap_ocup_max", ByteType()),
    Field("issuer_cnpj_number", width=14),
    Field("vin_condition", width=10),
    Field("code_brand_mode", width=10),
    Field("sales_order_type", width=6),
    Field("item_category", width=9),
)
BUSINESS_COLUMNS = tuple(field.name for field in BUSINESS_FIELDS)
YEAR_COLUMNS = ("manufacturing_year", "model_year")

# Maps Silver and Gold column names to the ERP's spelling where the two differ.
BRONZE_COLUMN_ALIASES = {"item_category": "item_categoy"}

# Label columns that enrichment adds to Gold. The division label follows its code column; the others are appended last.
_DIVISION_LABEL_FIELD = Field("division_description", width=100, added_later=True)
_TRAILING_LABEL_FIELDS = (
    Field("store_name_crm", width=100, added_later=True),
    Field("dealer_group", width=100, added_later=True),
    Field("payment_condition_description_dim", width=255, added_later=True),
    Field("plant_description", width=100, added_later=True),
    Field("origem_chassi", width=20, added_later=True),
)
LABEL_FIELDS = (*_TRAILING_LABEL_FIELDS, _DIVISION_LABEL_FIELD)
LABEL_COLUMNS = tuple(field.name for field in LABEL_FIELDS)

COUNTER_COLUMNS = (
    "source_rows",
    "selected_rows",
    "inserted_rows",
    "updated_rows",
    "rejected_rows",
)

_ID_FIELD = Field("id", LongType(), required=True)
_AUDIT_FIELDS = (
    Field("id_execucao", LongType(), required=True),
    Field("usuario", width=100, required=True),
    Field("source_file", width=255),
)
_DIVISION_LABEL_INDEX = BUSINESS_COLUMNS.index("division") + 1


def to_bronze_name(name: str) -> str:
    """Return the Bronze name of a Silver column."""
    return BRONZE_COLUMN_ALIASES.get(name, name)


# Bronze stores raw ERP data: there are no not-null or length constraints, and years remain strings.
RAW_BUSINESS_FIELDS = tuple(
    Field(
        to_bronze_name(field.name),
        StringType() if field.name in YEAR_COLUMNS else field.type,
    )
    for field in BUSINESS_FIELDS
)

BRONZE = TableSpec(
    "bronze_billing",
    (
        _ID_FIELD,
        *RAW_BUSINESS_FIELDS,
        Field("dt_carga", TimestampNTZType()),
        Field("source_file"),
    ),
)
SILVER = TableSpec(
    "silver_billing",
    (
        _ID_FIELD,
        replace(_ID_FIELD, name="id_bronze"),
        *BUSINESS_FIELDS,
        Field("dt_carga", TimestampNTZType(), required=True),
        *_AUDIT_FIELDS,
    ),
)
# The Silver columns that are populated from a Bronze delivery.
SILVER_SOURCE_FIELDS = tuple(
    field
    for field in SILVER.fields
    if field.name in (*BUSINESS_COLUMNS, "dt_carga", "source_file")
)
GOLD = TableSpec(
    "gold_billing",
    (
        _ID_FIELD,
        replace(_ID_FIELD, name="id_silver"),
        *BUSINESS_FIELDS[:_DIVISION_LABEL_INDEX],
        _DIVISION_LABEL_FIELD,
        *BUSINESS_FIELDS[_DIVISION_LABEL_INDEX:],
        Field("dt_carga_silver", TimestampNTZType()),
        Field("dt_carga_gold", TimestampNTZType(), required=True),
        *_AUDIT_FIELDS,
        *_TRAILING_LABEL_FIELDS,
    ),
)
RUN_LOG = TableSpec(
    "etl_execution_log",
    (
        replace(_ID_FIELD, name="id_execution"),
        Field("procedure_name", width=100, required=True),
        Field("source_table", width=100, required=True),
        Field("target_table", width=100, required=True),
        Field("execution_status", required=True),
        Field("executed_by", width=100, required=True),
        Field("started_at", TimestampNTZType(), required=True),
        Field("finished_at", TimestampNTZType()),
        *(Field(name, LongType(), required=True) for name in COUNTER_COLUMNS),
        Field("error_code"),
        Field("error_message"),
        Field("execution_duration_seconds", LongType()),
        Field("created_at", TimestampNTZType(), required=True),
    ),
)
EXTRACT_LINES = TableSpec(
    "extract_lines",
    (
        Field("source_file", required=True),
        Field("line_no", LongType(), required=True),
        Field("received_at", TimestampNTZType(), required=True),
        Field("line_text", required=True),
    ),
)
# The attributes encoded in an access key, stored for every invoice separately from the three medallion layers.
INVOICE_KEYS = TableSpec(
    "silver_invoice_keys",
    (
        _ID_FIELD,
        Field("chave_de_acesso"),
        Field("issuance_date", DateType()),
        *map(Field, ("issuer_cnpj_number", "invoice_series", "invoice_number")),
    ),
)

OPERATION_CODES = TableSpec(
    "dim_cfop", (Field("cfop"), Field("ativo", IntegerType()), Field("cfop_car"))
)
TARIFF_CODES = TableSpec("dim_ncm", (Field("ncm"), Field("ativo", IntegerType())))
DEALERS = TableSpec(
    "mapping_dealer",
    (
        Field("sap_code", LongType()),
        Field("status_store"),
        Field("store_name_crm"),
        Field("dealer_group"),
    ),
)
PAYMENT_TERMS = TableSpec(
    "dim_cond_pagamento", (Field("cond_pgto_sap"), Field("payment_term_description"))
)
PLANTS = TableSpec("dim_plant", (Field("plant_code"), Field("plant_description")))
DIVISIONS = TableSpec(
    "dim_sales_order_type",
    (Field("sales_order_type"), Field("sales_order_type_description")),
)
