"""Reports over curated tables agree with SQL that DuckDB runs on those tables as written."""

import datetime as dt
from collections import Counter

import duckdb
import pytest

from streamweave.plans import analytics, contacts, curated, enrich

SIGNED = "sum(CASE WHEN transaction_type = 'credit' THEN amount ELSE -amount END)"
CREDIT = "coalesce(sum(amount) FILTER (transaction_type = 'credit'), 0)"
DEBIT = "coalesce(sum(amount) FILTER (transaction_type = 'debit'), 0)"

CASES = {
    analytics.daily_type_totals: """
        SELECT CAST(transaction_date AS DATE), transaction_type, count(*), sum(amount) FROM tx GROUP BY ALL""",
    analytics.monthly_net_flow: f"""
        SELECT CAST(date_trunc('month', transaction_date) AS DATE), {CREDIT}, {DEBIT}, {SIGNED},
               count(DISTINCT profile_uuid) FROM tx GROUP BY 1""",
    analytics.profile_spend_summary: f"""
        SELECT profile_uuid, count(*), {CREDIT}, {DEBIT}, {SIGNED}, min(transaction_date), max(transaction_date)
        FROM tx GROUP BY 1""",
    analytics.top_profiles_by_volume: """
        SELECT row_number() OVER (ORDER BY sum(amount) DESC, profile_uuid), profile_uuid, sum(amount), count(*)
        FROM tx GROUP BY profile_uuid ORDER BY 1 LIMIT 100""",
    analytics.activity_cohorts: """
        WITH active AS (SELECT DISTINCT profile_uuid, date_trunc('month', transaction_date) AS month FROM tx),
        cohorts AS (SELECT *, min(month) OVER (PARTITION BY profile_uuid) AS cohort FROM active)
        SELECT CAST(cohort AS DATE), date_diff('month', cohort, month) AS later, count(*),
               (SELECT count(DISTINCT profile_uuid) FROM cohorts AS c WHERE c.cohort = cohorts.cohort)
        FROM cohorts GROUP BY cohort, later""",
    curated.enrich_latest_profile: """
        SELECT transaction_id, profile_uuid, amount, transaction_date, transaction_type, full_name, email, phone, address
        FROM tx JOIN profiles ON profile_uuid = uuid""",
}


def _plain(row):
    return tuple(int(v) if isinstance(v, bool | float) and v == int(v) else
                 v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v
                 for v in row)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def curated_tables(request, spark, data_root, tmp_path_factory):
    folder, out = f"{data_root}/{request.param}", tmp_path_factory.mktemp("curated")
    curated.clean_transactions(spark, folder, f"{out}/tx")
    curated.latest_profiles(spark, folder, f"{out}/profiles")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("tx", "profiles"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{out}/{name}/*.parquet')")
    return folder, con


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_report_matches_sql(spark, curated_tables, job):
    folder, con = curated_tables
    got = Counter(_plain(r) for r in job(spark, folder).collect())
    assert got == Counter(_plain(r) for r in con.execute(CASES[job]).fetchall()) and got


def test_outliers_lie_beyond_three_deviations(spark, curated_tables):
    folder, con = curated_tables
    want = con.execute("""
        WITH stats AS (SELECT transaction_type, avg(amount) AS mean, stddev_pop(amount) AS sd FROM tx GROUP BY 1)
        SELECT transaction_id FROM tx JOIN stats USING (transaction_type) WHERE abs(amount - mean) > 3 * sd""").fetchall()
    assert {r.transaction_id for r in analytics.amount_outliers(spark, folder).collect()} == {r[0] for r in want}


def test_a_masked_export_shows_no_contact_data(spark, curated_tables):
    folder, con = curated_tables
    rows = contacts.masked_enriched_export(spark, folder)
    assert not {"full_name", "address", "email", "phone"} & set(rows.columns)
    assert rows.where(r"NOT email_masked RLIKE '^.[*]{3}@[^@]+$' OR NOT phone_masked RLIKE '^[*]{3}-[*]{3}-[0-9]{4}$'").isEmpty()
    assert rows.count() == con.execute("SELECT count(*) FROM tx JOIN profiles ON profile_uuid = uuid").fetchone()[0]


def test_orphans_and_silent_profiles_have_no_partner(spark, curated_tables):
    folder, con = curated_tables
    orphans = {r.transaction_id for r in enrich.orphan_transactions(spark, folder).collect()}
    known = con.execute("SELECT transaction_id FROM tx WHERE profile_uuid NOT IN (SELECT uuid FROM profiles)").fetchall()
    assert {r[0] for r in known} <= orphans
    silent = {r.uuid for r in enrich.profiles_without_transactions(spark, folder).collect()}
    assert not silent & {r[0] for r in con.execute("SELECT profile_uuid FROM tx").fetchall()}
