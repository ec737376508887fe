"""Declared schemas of the ERP tables and the readers that use them.

Every reader passes the declared schema to ``spark.read`` so a scan never
infers types from the data and column pruning and filter pushdown reach the
Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kontor.session import is_local_path, local_path

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DateType()
_AMOUNT = T.DecimalType(18, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PA_EXPORT = _schema(
    ("mvmt_object_i_d", _L),
    ("company", _S),
    ("part_i_d", _S),
    ("mvmt_m_r_p_area", _S),
    ("part_desc1", _S),
    ("part_desc2", _S),
    ("part_group", _S),
    ("part_group_desc", _S),
    ("part_type", _I),
    ("part_type_description", _S),
    ("mvmt_m_r_p_group", _S),
    ("mvmt_m_r_p_group_desc", _S),
    ("part_selection", _S),
    ("s_artikel_sb_produktmanager", _S),
    ("part_replenishment_time", _I),
    ("export_date_to", _D),
    ("mvmt_creation_date_time", T.TimestampNTZType()),
    ("process_date", _D),
    ("pur_order_doc_date", _D),
    ("pur_order_line_creation_date", _D),
    ("pur_order_line_requested_date", _D),
    ("pur_stock_rec_line_creation_date", _D),
    ("pur_order_doc_open", T.BooleanType()),
    ("prod_order_start_date", _D),
    ("prod_order_end_date", _D),
    ("supplier_i_d", _S),
    ("mvmt_average_costs_total_corp_cur", _AMOUNT),
    ("mvmt_on_hand", _AMOUNT),
    ("mvmt_usage", _AMOUNT),
    ("mvmt_m_l_m_safety_stock", _AMOUNT),
    ("mvmt_average_costs_del_costs_fix", _AMOUNT),
    ("mvmt_average_costs_del_costs_var", _AMOUNT),
    ("pur_inv_doc_date", _D),
    ("payment_netto_due_date", _D),
    ("payment_last_pay_date", _D),
    ("customer_i_d", _S),
    ("customer_since", _D),
    ("x_xbestandskunde_seit", _D),
)

PART_SUPPLIER = _schema(
    ("company", _S),
    ("part_i_d", _S),
    ("part_supp_o_i_d", _S),
    ("part_supp_order_multiple", _AMOUNT),
    ("part_supp_min_order_qty", _AMOUNT),
    ("part_supp_lead_days", _I),
)

FORECAST = _schema(
    ("metric", _S),
    ("frequency", _S),
    ("categorical_column", _S),
    ("categorical_value", _S),
    ("group_by_column", _S),
    ("group_by_value", _S),
    ("prediction_num", _I),
    ("historic_data_filled", _I),
    ("prediction_date", _D),
    ("prediction_value_raw", _AMOUNT),
    ("prediction_value", _AMOUNT),
    ("prediction_upper", _AMOUNT),
    ("prediction_lower", _AMOUNT),
)

FORECAST_VALIDATION = _schema(
    ("metric", _S),
    ("frequency", _S),
    ("categorical_column", _S),
    ("categorical_value", _S),
    ("group_by_value", _S),
    ("historic_data_filled", _I),
    ("prediction_date", _D),
    ("r2_score", _AMOUNT),
)

CONTRACT_VERSIONS = _schema(
    ("shard", _S),
    ("vertrag_nr", _S),
    ("firma_vertrag", _S),
    ("kunde", _S),
    ("x_index", _I),
    ("vertragsart", _S),
    ("gueltig_ab", _D),
    ("gueltig_bis", _D),
    ("jahreswert", T.DecimalType(18, 2)),
    ("waehrung", _S),
    ("bemerkung", _S),
)

# The 21 staged customer fields, all text, in target-system order.
CUSTOMER_STAGING_COLUMNS = [
    "s_kunde_kunde__001_",
    "s_adresse_name1__003_",
    "s_adresse_staat__004_",
    "s_adresse_ort__005_",
    "s_adresse_suchbegriff__006_",
    "s_adresse_selektion__007_",
    "s_adresse_name2__012_",
    "s_adresse_name3__013_",
    "s_adresse_plz__014_",
    "s_adresse_strasse__018_",
    "s_adresse_hausnummer__020_",
    "s_adresse_plz_postfach__022_",
    "s_adresse_postfach__023_",
    "s_adresse_email__025_",
    "s_adresse_homepage__026_",
    "s_adresse_handy__027_",
    "s_adresse_telefon__028_",
    "s_adresse_longitude__033_",
    "s_adresse_latitude__034_",
    "s_kunde_suchbegriff__035_",
    "s_kunde_branche__038_",
]
CUSTOMER_STAGING = _schema(*[(c, _S) for c in CUSTOMER_STAGING_COLUMNS])

VERDICTS = _schema(
    ("classification", _S),
    ("value", _S),
    ("status", _S),
    ("status_message", _S),
)

PARTY_RECORDS = _schema(
    ("record_id", _L),
    ("source", _S),
    ("name", _S),
    ("name2", _S),
    ("name3", _S),
    ("address1", _S),
    ("registry_code", _S),
    ("nace_code", _S),
)

REVENUE_IDENTITY_COLUMNS = [
    "subgroup",
    "logo",
    "customer",
    "customer_id",
    "revenue_stream",
    "legal_entity",
    "legal_entity_no",
    "version_type",
]
# Month columns of the revenue sheet, January 2023 to December 2024.
REVENUE_MONTH_COLUMNS = [f"p_{y}_{m:02d}" for y in (2023, 2024) for m in range(1, 13)]
REVENUE_SHEET = _schema(
    ("row_id", _L),
    ("sheet", _S),
    *[(c, _S) for c in REVENUE_IDENTITY_COLUMNS],
    *[(c, _S) for c in REVENUE_MONTH_COLUMNS],
)

SCHEMAS: dict[str, T.StructType] = {
    "pa_export": PA_EXPORT,
    "part_supplier": PART_SUPPLIER,
    "forecast": FORECAST,
    "forecast_validation": FORECAST_VALIDATION,
    "contract_versions": CONTRACT_VERSIONS,
    "customer_staging": CUSTOMER_STAGING,
    "verdicts": VERDICTS,
    "party_records": PARTY_RECORDS,
    "revenue_sheet": REVENUE_SHEET,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table inside a tables folder (``<dir>/<name>.parquet``)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_source(tables_dir: str, name: str) -> tuple[str, str | None]:
    """The folder from which a table can be streamed, and the file name to keep to, if any.

    A table stored as a folder of files is streamed from that folder. One stored
    as a single local file is streamed from its parent folder, filtered to that
    file name, since a file stream reads folders.
    """
    path = table_path(tables_dir, name)
    if is_local_path(path) and os.path.isfile(local_path(path)):
        return tables_dir, os.path.basename(local_path(path))
    return path, None


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def scan_tenant_table(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """Scan a table whose tenant namespace and name are parameters.

    ``namespace`` is either a catalog namespace that holds ``table`` (a
    database, or Spark's global temporary views) or a folder holding
    ``<table>.parquet``. Catalog names are passed through ``IDENTIFIER`` so no
    text is spliced into SQL.
    """
    if "/" not in namespace and spark.catalog.tableExists(f"{namespace}.{table}"):
        return spark.sql(
            "SELECT * FROM IDENTIFIER(:name)", args={"name": f"{namespace}.{table}"}
        )
    return read_table(spark, namespace, table)
