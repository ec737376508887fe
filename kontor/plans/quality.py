"""Master-data validation jobs over the staged customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kontor.operators import migration
from kontor.operators import quality as dq
from kontor.sources.reports import write_table
from kontor.sources.tables import CUSTOMER_STAGING_COLUMNS, read_table


def _staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_staging")


def _verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    # a lookup of stored checks; broadcast once its size is checked
    return read_table(spark, tables_dir, "verdicts")


def customer_migration_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the customers to release and those in quarantine as two tables; returns both read back.

    The records are judged once and stored, so both tables rest on the same verdicts.
    """
    judged = write_table(
        migration.judge_records(_staging(spark, tables_dir), _verdicts(spark, tables_dir)), "judged_customers"
    )
    released, held = migration.split_released(judged)
    return write_table(released, "released_customers"), write_table(held, "quarantined_customers")


def customer_migration_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged customers that are fit for the target system, one record per customer number."""
    return customer_migration_tables(spark, tables_dir)[0]


def check_mandatory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mandatory customer fields that are NULL or empty."""
    return dq.check_mandatory(_staging(spark, tables_dir))


def check_max_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer field values longer than their column's limit."""
    return dq.check_max_length(_staging(spark, tables_dir))


def check_sign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minus-sign faults in the customer number and the coordinates."""
    return dq.check_sign(_staging(spark, tables_dir))


def check_decimal_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Too many decimal places in the customer number and the coordinates."""
    return dq.check_decimal_places(_staging(spark, tables_dir))


def check_integer_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Too many digits before the decimal comma."""
    return dq.check_integer_digits(_staging(spark, tables_dir))


def check_german_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number fields that are not in German notation."""
    return dq.check_german_number(_staging(spark, tables_dir))


def check_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail addresses breaking the seven format rules."""
    return dq.check_email(_staging(spark, tables_dir))


def check_homepage_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home pages that a stored URL verdict marks for checking."""
    return dq.check_lookup(_staging(spark, tables_dir), _verdicts(spark, tables_dir))


def customer_validation_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged record with its fired messages and status."""
    return dq.validate_records(_staging(spark, tables_dir), _verdicts(spark, tables_dir))


def customer_deficiency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing staged records with their messages and fields under business labels."""
    return dq.deficiency_report(_staging(spark, tables_dir), _verdicts(spark, tables_dir))


# ---- DuckDB SQL, generated from the same rule table -----------------------

def _no_minus(c: str) -> str:
    return f"replace({c}, '-', '')"


def _integer_part(c: str) -> str:
    p = f"instr({_no_minus(c)}, ',')"
    s = f"replace(replace(replace(replace({c}, '-', ''), ' ', ''), '.', ''), ',', '')"
    return f"(CASE WHEN {p} > 0 THEN left({s}, {p} - 1) ELSE {s} END)"


_EMAIL_SQL = {
    1: "regexp_matches({c}, '" + dq.EMAIL_FORBIDDEN + "')",
    2: "instr({c}, '..') > 0",
    3: "{c} LIKE '.%'",
    4: "{c} LIKE '%.'",
    5: "length({c}) - length(replace({c}, '@', '')) <> 1",
    6: "instr(substring({c}, instr({c}, '@') + 1), '.') = 0",
    7: "NOT regexp_matches({c}, '^[^ \\t\\n\\x0B\\f\\r@]+@[^ \\t\\n\\x0B\\f\\r@]+\\.[^ \\t\\n\\x0B\\f\\r@]+$')",
}


def rule_sql(rule: dq.Rule) -> str:
    """DuckDB predicate of one rule (the lookup rule reads ``v.status``)."""
    c = rule.column
    if rule.kind == "mandatory":
        return f"({c} IS NULL OR {c} = '')"
    if rule.kind == "max_length":
        return f"length({c}) > {rule.limit}"
    if rule.kind == "unsigned":
        return f"instr({c}, '-') > 0"
    if rule.kind == "signed":
        return f"(instr({c}, '-') > 0 AND left({c}, 1) <> '-')"
    if rule.kind == "decimal_places":
        v = _no_minus(c)
        if rule.limit == 0:
            return f"instr({v}, ',') > 0"
        return f"(instr({v}, ',') > 0 AND length({v}) - instr({v}, ',') > {rule.limit})"
    if rule.kind == "integer_digits":
        return f"length({_integer_part(c)}) > {rule.limit}"
    if rule.kind == "german_number":
        return f"NOT regexp_matches({_no_minus(c)}, '^([0-9]+|[0-9]{{1,3}}(\\.[0-9]{{3}})*)(,[0-9]+)?$')"
    if rule.kind == "email":
        return _EMAIL_SQL[rule.limit].format(c=c)
    if rule.kind == "lookup":
        return "v.status = 'check'"
    raise ValueError(rule.kind)


def _message_sql(rule: dq.Rule) -> str:
    if rule.kind == "lookup":
        return f"'{dq.VERDICT_PREFIX}' || coalesce(v.status_message, '')"
    return "'" + rule.text().replace("'", "''") + "'"


def _rows_sql(rules, select_fields) -> str:
    return " UNION ALL ".join(
        f"SELECT s_kunde_kunde__001_ AS customer_number, {select_fields(r)} "
        f"FROM customer_staging WHERE {rule_sql(r)}"
        for r in rules
    )


_R = dq.CUSTOMER_RULES
CHECK_MANDATORY_SQL = _rows_sql(
    dq.rules_of("mandatory"), lambda r: f"'{r.column}' AS column, 'mandatory' AS rule"
)
CHECK_MAX_LENGTH_SQL = _rows_sql(
    dq.rules_of("max_length"),
    lambda r: f"'{r.column}' AS column, {r.column} AS value, "
    f"CAST(length({r.column}) AS INT) AS length, {r.limit} AS max_length",
)
CHECK_SIGN_SQL = _rows_sql(
    [r for r in _R if r.kind in ("unsigned", "signed")],
    lambda r: f"'{r.column}' AS column, {r.column} AS value",
)
CHECK_DECIMAL_PLACES_SQL = _rows_sql(
    dq.rules_of("decimal_places"), lambda r: f"'{r.column}' AS column, {r.column} AS value"
)
CHECK_INTEGER_DIGITS_SQL = _rows_sql(
    dq.rules_of("integer_digits"),
    lambda r: f"'{r.column}' AS column, {r.column} AS value, "
    f"CAST(length({_integer_part(r.column)}) AS INT) AS digits",
)
CHECK_GERMAN_NUMBER_SQL = _rows_sql(
    dq.rules_of("german_number"), lambda r: f"'{r.column}' AS column, {r.column} AS value"
)
CHECK_EMAIL_SQL = _rows_sql(
    dq.rules_of("email"), lambda r: f"{r.column} AS value, {r.limit} AS rule"
)

# DuckDB: home pages with a stored URL verdict of status 'check'.
CHECK_HOMEPAGE_VERDICT_SQL = """
SELECT s.s_kunde_kunde__001_ AS customer_number, s.s_adresse_homepage__026_ AS homepage,
       v.status_message
FROM customer_staging s JOIN verdicts v
  ON v.classification = 'URL' AND v.value = s.s_adresse_homepage__026_ AND v.status = 'check'
"""


def _validation_sql() -> str:
    fields = ", ".join(f"s.{c}" for c in CUSTOMER_STAGING_COLUMNS)
    msgs = ", ".join(
        f"CASE WHEN {rule_sql(r)} THEN {_message_sql(r)} END" for r in _R
    )
    fired = " OR ".join(f"coalesce({rule_sql(r)}, false)" for r in _R)
    return f"""
SELECT {fields},
       concat_ws(chr(10), {msgs}) AS deficiency_message,
       CASE WHEN {fired} THEN 'check' ELSE 'ok' END AS status
FROM customer_staging s
LEFT JOIN (
  SELECT value, CASE WHEN bool_or(status = 'check') THEN 'check' ELSE min(status) END AS status,
         string_agg(DISTINCT status_message, chr(10) ORDER BY status_message)
           FILTER (WHERE status = 'check') AS status_message
  FROM verdicts WHERE classification = 'URL' GROUP BY value
) v ON v.value = s.s_adresse_homepage__026_
"""


# DuckDB: every record with its messages (rule order) and status.
CUSTOMER_VALIDATION_STATUS_SQL = _validation_sql()


def _deficiency_sql() -> str:
    labels = ", ".join(
        f'{c} AS "{dq.FIELD_LABELS[c][0]}"' for c in CUSTOMER_STAGING_COLUMNS
    )
    return (
        f"SELECT deficiency_message, {labels} FROM ({CUSTOMER_VALIDATION_STATUS_SQL}) "
        f"WHERE status <> 'ok'"
    )


# DuckDB: failing records under business labels.
CUSTOMER_DEFICIENCY_REPORT_SQL = _deficiency_sql()

# DuckDB: distinct records without a fired rule whose customer number no other such record has.
CUSTOMER_MIGRATION_LOAD_SQL = f"""
WITH fit AS (
  SELECT DISTINCT {', '.join(CUSTOMER_STAGING_COLUMNS)} FROM ({CUSTOMER_VALIDATION_STATUS_SQL}) WHERE status = 'ok')
SELECT * FROM fit QUALIFY count(*) OVER (PARTITION BY s_kunde_kunde__001_) = 1
"""
