import pytest

from helpers import assert_matches_sql, tables_dir
from kontor.plans import quality as jobs
from kontor.sources.tables import CUSTOMER_STAGING

CASES = [
    (jobs.check_mandatory, jobs.CHECK_MANDATORY_SQL),
    (jobs.check_max_length, jobs.CHECK_MAX_LENGTH_SQL),
    (jobs.check_sign, jobs.CHECK_SIGN_SQL),
    (jobs.check_decimal_places, jobs.CHECK_DECIMAL_PLACES_SQL),
    (jobs.check_integer_digits, jobs.CHECK_INTEGER_DIGITS_SQL),
    (jobs.check_german_number, jobs.CHECK_GERMAN_NUMBER_SQL),
    (jobs.check_email, jobs.CHECK_EMAIL_SQL),
    (jobs.check_homepage_verdict, jobs.CHECK_HOMEPAGE_VERDICT_SQL),
    (jobs.customer_validation_status, jobs.CUSTOMER_VALIDATION_STATUS_SQL),
    (jobs.customer_deficiency_report, jobs.CUSTOMER_DEFICIENCY_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb_sql(spark, job, sql, folder):
    d = tables_dir(folder)
    assert_matches_sql(job(spark, d), sql, d, f"{job.__name__}@{folder}")


VALID = {
    "s_kunde_kunde__001_": "12345",
    "s_adresse_name1__003_": "Muster GmbH",
    "s_adresse_staat__004_": "DE",
    "s_adresse_ort__005_": "Köln",
    "s_adresse_email__025_": "info@muster.de",
    "s_adresse_longitude__033_": "8,6821",
    "s_adresse_latitude__034_": "-50,1109",
}


def _records(spark, *overrides):
    rows = []
    for o in overrides:
        rec = dict(VALID)
        rec.update(o)
        rows.append(tuple(rec.get(f.name) for f in CUSTOMER_STAGING.fields))
    return spark.createDataFrame(rows, CUSTOMER_STAGING)


def _verdicts(spark, rows=()):
    return spark.createDataFrame(
        list(rows), "classification string, value string, status string, status_message string"
    )


def _breaking_value(rule):
    if rule.kind == "mandatory":
        return ""
    if rule.kind == "max_length":
        return "x" * (rule.limit + 1)
    if rule.kind in ("unsigned", "signed"):
        return "1-2"
    if rule.kind == "decimal_places":
        return "1," + "1" * (rule.limit + 1)
    if rule.kind == "integer_digits":
        return "1" * (rule.limit + 1)
    if rule.kind == "german_number":
        return "8.5"
    return None


def test_status_is_ok_exactly_when_no_message_fired(spark):
    from helpers import tables_dir
    from kontor.plans import quality as quality_jobs

    out = quality_jobs.customer_validation_status(spark, tables_dir("sf0.01"))
    bad = out.where(
        ((out.status == "ok") & (out.deficiency_message != ""))
        | ((out.status == "check") & (out.deficiency_message == ""))
        | ~out.status.isin("ok", "check")
    )
    assert bad.count() == 0
    assert out.where(out.status == "check").count() > 0
