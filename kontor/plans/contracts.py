"""Contract reporting jobs over the contract shards and the ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.operators import contracts as con
from kontor.session import new_output_path
from kontor.sources.reports import write_table
from kontor.sources.tables import read_table
from kontor.streaming.contracts import merge_history, run_contract_merge, version_history

# Shard codes of the stored contract table, in append order.
SHARDS = ("vk", "sv", "wv", "mv")


def contract_shards(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    """The four shards of the stored contract table, one DataFrame each."""
    stored = read_table(spark, tables_dir, "contract_versions")
    return [stored.where(F.col("shard") == s) for s in SHARDS]


def union_contract_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All shards appended into one contract list, duplicates kept."""
    return con.union_contract_shards(*contract_shards(spark, tables_dir))


def _all_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of all shards in one scan of the stored table."""
    return read_table(spark, tables_dir, "contract_versions").where(F.col("shard").isin(*SHARDS))


def latest_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows carrying the highest version of their company and customer."""
    return con.latest_contracts(_all_contracts(spark, tables_dir))


def contracts_with_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest contracts with the customers' since-dates, written as a table."""
    contracts = _all_contracts(spark, tables_dir)
    ledger = read_table(spark, tables_dir, "pa_export")
    return write_table(con.contracts_with_customers(contracts, ledger), "contracts_with_customers")


_CONTRACT_COLS = (
    "shard, vertrag_nr, firma_vertrag, kunde, x_index, vertragsart, gueltig_ab, "
    "gueltig_bis, jahreswert, waehrung, bemerkung"
)

# DuckDB: the shards appended (the stored table as a multiset).
UNION_CONTRACT_SHARDS_SQL = " UNION ALL ".join(
    f"SELECT {_CONTRACT_COLS} FROM contract_versions WHERE shard = '{s}'" for s in SHARDS
)

# DuckDB: dense rank 1 per (company, customer), NULL index last.
LATEST_CONTRACTS_SQL = f"""
SELECT {_CONTRACT_COLS}, CAST(rownum AS INT) AS rownum FROM (
  SELECT *, DENSE_RANK() OVER (PARTITION BY firma_vertrag, kunde
                               ORDER BY x_index DESC NULLS LAST) AS rownum
  FROM ({UNION_CONTRACT_SHARDS_SQL})
) WHERE rownum = 1
"""

# DuckDB: latest contracts left-joined to the ledger's distinct since-dates.
CONTRACTS_WITH_CUSTOMERS_SQL = f"""
WITH rd AS ({LATEST_CONTRACTS_SQL}),
cust AS (SELECT DISTINCT company, customer_i_d, customer_since, x_xbestandskunde_seit FROM pa_export)
SELECT rd.*, cust.customer_since, cust.x_xbestandskunde_seit
FROM rd LEFT JOIN cust ON cust.company = rd.firma_vertrag AND cust.customer_i_d = rd.kunde
"""


def customer_contract_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual value and contract counts of each customer's latest contracts."""
    return con.customer_contract_value(_all_contracts(spark, tables_dir))


# DuckDB: latest contracts summed per company, customer and currency.
CUSTOMER_CONTRACT_VALUE_SQL = f"""
SELECT firma_vertrag, kunde, upper(trim(waehrung)) AS currency,
       COUNT(*)::BIGINT AS contract_rows, COUNT(DISTINCT vertrag_nr)::BIGINT AS contracts,
       SUM(jahreswert)::DECIMAL(28,2) AS annual_value,
       COUNT(*) FILTER (WHERE gueltig_bis IS NULL)::BIGINT AS open_ended_rows
FROM (SELECT DISTINCT * FROM ({LATEST_CONTRACTS_SQL}))
GROUP BY 1, 2, 3
"""


def contract_renewal_outlook(
    spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2025, 1, 1)
) -> DataFrame:
    """Annual contract value that expires in each of the next twelve months, and what stays."""
    return con.contract_renewal_outlook(_all_contracts(spark, tables_dir), as_of)


# DuckDB: distinct latest contracts against the twelve months of 2025.
CONTRACT_RENEWAL_OUTLOOK_SQL = f"""
WITH latest AS (
  SELECT DISTINCT *, upper(trim(waehrung, E' \\t\\n\\r')) AS currency FROM ({LATEST_CONTRACTS_SQL})
),
months AS (
  SELECT CAST(m AS DATE) AS month, last_day(CAST(m AS DATE)) AS last
  FROM unnest(generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS t(m)
),
pairs AS (SELECT DISTINCT firma_vertrag AS company, currency FROM latest)
SELECT company, p.currency, month,
  (SELECT COUNT(DISTINCT vertrag_nr) FROM latest l WHERE l.firma_vertrag = company
    AND l.currency IS NOT DISTINCT FROM p.currency AND gueltig_bis BETWEEN month AND last)::BIGINT AS expiring_contracts,
  COALESCE((SELECT SUM(jahreswert) FROM latest l WHERE l.firma_vertrag = company
    AND l.currency IS NOT DISTINCT FROM p.currency AND gueltig_bis BETWEEN month AND last), 0)::DECIMAL(38,2) AS expiring_value,
  COALESCE((SELECT SUM(jahreswert) FROM latest l WHERE l.firma_vertrag = company
    AND l.currency IS NOT DISTINCT FROM p.currency AND (gueltig_ab IS NULL OR gueltig_ab <= last)
    AND (gueltig_bis IS NULL OR gueltig_bis > last)), 0)::DECIMAL(38,2) AS remaining_value
FROM pairs p CROSS JOIN months
"""


def latest_contracts_merge(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """The latest-version table built by merging the contracts year by year
    (by year of validity start, oldest first).

    A later call with the same ``work_dir`` resumes a stopped merge, or merges
    a folder of further contracts into the table."""
    work = work_dir or new_output_path(spark, "latest_contracts_merge")
    return run_contract_merge(spark, _all_contracts(spark, tables_dir), work)


def contract_version_history(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Which contract version of each customer was current when, kept while contract rows arrive year by year.

    A later call with the same ``work_dir`` resumes or takes in further contracts."""
    work = work_dir or new_output_path(spark, "contract_version_history")
    merged = run_contract_merge(spark, _all_contracts(spark, tables_dir), work, merge=merge_history)
    return version_history(merged)


# DuckDB: every distinct row with the start of its version and the earliest start of a higher one.
CONTRACT_VERSION_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT {_CONTRACT_COLS} FROM ({UNION_CONTRACT_SHARDS_SQL})),
v AS (
  SELECT firma_vertrag, kunde, coalesce(x_index, -2147483648) AS version,
         min(coalesce(gueltig_ab, DATE '0001-01-01')) AS start
  FROM r GROUP BY ALL),
p AS (
  SELECT *, (SELECT min(h.start) FROM v h WHERE h.firma_vertrag IS NOT DISTINCT FROM v.firma_vertrag
             AND h.kunde IS NOT DISTINCT FROM v.kunde AND h.version > v.version) AS until
  FROM v)
SELECT r.*, nullif(p.start, DATE '0001-01-01') AS current_from, (p.until - 1)::DATE AS current_to
FROM r JOIN p ON p.firma_vertrag IS NOT DISTINCT FROM r.firma_vertrag AND p.kunde IS NOT DISTINCT FROM r.kunde
 AND p.version = coalesce(r.x_index, -2147483648)
WHERE p.until IS NULL OR p.start < p.until
"""

# DuckDB: the merged target equals the latest contracts without the rank.
LATEST_CONTRACTS_MERGE_SQL = f"SELECT {_CONTRACT_COLS} FROM ({LATEST_CONTRACTS_SQL})"
