"""Ready-to-run jobs: each takes a session and a folder of the seven raw Parquet tables.

Every job reads the tables it needs from ``path`` (``<path>/<table>.parquet``)
and returns a lazy DataFrame; nothing is collected. Jobs that depend on the
observation cutoff compute it once and share it across the facts they build.
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators import accounts as ac
from churnscope.operators import attribution as at
from churnscope.operators import integrity as ig
from churnscope.operators import plans as pl
from churnscope.operators import quality as q
from churnscope.operators import repair as rp
from churnscope.operators import temporal as tp
from churnscope.plans import analytics as an
from churnscope.plans import dimensions as dims
from churnscope.plans import facts as fx
from churnscope.plans import forecasting as fc
from churnscope.plans import metrics as mx
from churnscope.plans import publish as pub
from churnscope.plans import revenue as rv
from churnscope.plans import sharing as sh
from churnscope.session import checkpoint_root
from churnscope.sources.tables import RawTables, read_tables


class Star:
    """The raw tables of one folder and the facts built from them, sharing one cutoff."""

    def __init__(self, spark: SparkSession, raw: RawTables, cutoff=None):
        self.spark = spark
        self.raw = raw
        self._cutoff = cutoff

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Star":
        return cls(spark, read_tables(spark, path))

    @property
    def cutoff(self):
        if self._cutoff is None:
            self._cutoff = fx.cutoff_of(self.raw)
        return self._cutoff

    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.spark)

    def dim_customer(self) -> DataFrame:
        return dims.dim_customer(self.raw.customers)

    def dim_plan(self) -> DataFrame:
        return dims.dim_plan(self.raw.plans)

    def dim_phone(self) -> DataFrame:
        return dims.dim_phone(self.raw.phone_number)

    def dim_csr(self) -> DataFrame:
        return dims.dim_csr(self.raw.customer_service_rep)

    def fact_subscription_payment(self) -> DataFrame:
        return fx.fact_subscription_payment(self.raw.subscriptions, self.raw.payments)

    def fact_subscription_outcome(self) -> DataFrame:
        r = self.raw
        return fx.fact_subscription_outcome(r.subscriptions, r.phone_number, r.plans, self.cutoff)

    def fact_support_request(self) -> DataFrame:
        return fx.fact_support_request(self.raw.support_requests)

    def fact_customer_support_impact(self) -> DataFrame:
        r = self.raw
        return fx.fact_customer_support_impact(r.support_requests, r.customers, r.subscriptions, r.plans,
                                               self.cutoff)

    def customer_request_summary(self) -> DataFrame:
        return fx.customer_request_summary(self.raw.customers, self.raw.support_requests)

    def phone_subscription_summary(self, impact: DataFrame | None = None) -> DataFrame:
        r = self.raw
        impact = impact if impact is not None else self.fact_customer_support_impact()
        return fx.phone_subscription_summary(r.phone_number, r.subscriptions, r.plans, r.support_requests,
                                             impact, self.cutoff)

    def relations(self) -> dict[str, DataFrame]:
        """The five dimensions and six facts of the star schema."""
        return {
            "dim_date": self.dim_date(),
            "dim_customer": self.dim_customer(),
            "dim_plan": self.dim_plan(),
            "dim_phone": self.dim_phone(),
            "dim_csr": self.dim_csr(),
            "fact_subscription_payment": self.fact_subscription_payment(),
            "fact_subscription_outcome": self.fact_subscription_outcome(),
            "fact_support_request": self.fact_support_request(),
            "fact_customer_support_impact": self.fact_customer_support_impact(),
            "customer_request_summary": self.customer_request_summary(),
            "phone_subscription_summary": self.phone_subscription_summary(),
        }


# ---------------------------------------------------------------- facts

def fact_subscription_payment(spark: SparkSession, path: str) -> DataFrame:
    """Revenue fact: every subscription period with each of its payments; unpaid periods kept."""
    return Star.read(spark, path).fact_subscription_payment()


def fact_subscription_outcome(spark: SparkSession, path: str) -> DataFrame:
    """Lifecycle fact: each period of a known phone and plan with its successor, plan move and outcome."""
    return Star.read(spark, path).fact_subscription_outcome()


def fact_support_request(spark: SparkSession, path: str) -> DataFrame:
    """Support request fact: distinct request rows with their open and close dates."""
    return Star.read(spark, path).fact_support_request()


def fact_customer_support_impact(spark: SparkSession, path: str) -> DataFrame:
    """Attribution fact: each request with the period in force when it was opened and what followed."""
    return Star.read(spark, path).fact_customer_support_impact()


def customer_request_summary(spark: SparkSession, path: str) -> DataFrame:
    """How often each customer contacted support, including customers who never did."""
    return Star.read(spark, path).customer_request_summary()


def phone_subscription_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per phone: subscription history, current status and attributed support, every phone included."""
    return Star.read(spark, path).phone_subscription_summary()


def dim_customer(spark: SparkSession, path: str) -> DataFrame:
    """Customer dimension with registration period and ages."""
    return Star.read(spark, path).dim_customer()


def dim_phone(spark: SparkSession, path: str) -> DataFrame:
    """Phone dimension with activation period and phone age."""
    return Star.read(spark, path).dim_phone()


def dim_plan(spark: SparkSession, path: str) -> DataFrame:
    """Plan catalogue dimension."""
    return Star.read(spark, path).dim_plan()


def dim_csr(spark: SparkSession, path: str) -> DataFrame:
    """Support staff dimension."""
    return Star.read(spark, path).dim_csr()


# ---------------------------------------------------------------- temporal operators

def data_boundary(spark: SparkSession, path: str) -> DataFrame:
    """The observation cutoff: the last date with any recorded event."""
    r = read_tables(spark, path)
    return tp.data_boundary(r.subscriptions, r.payments, r.support_requests)


def ranked_plans(spark: SparkSession, path: str) -> DataFrame:
    """The plan catalogue with each ladder plan's rank, tier and billing cycle."""
    return pl.ranked_plans(read_tables(spark, path).plans)


def request_enrichment(spark: SparkSession, path: str) -> DataFrame:
    """Requests of known customers with request date, minutes to resolve and age group at the time."""
    r = read_tables(spark, path)
    return at.request_enrichment(r.support_requests, r.customers)


def active_subscription_counts(spark: SparkSession, path: str) -> DataFrame:
    """Per request, the customer's periods and phones active on the request date."""
    r = read_tables(spark, path)
    return at.active_subscription_counts(r.support_requests, r.customers, r.subscriptions)


def unique_attribution(spark: SparkSession, path: str) -> DataFrame:
    """Per request, the single period in force when it was opened, when exactly one matches."""
    r = read_tables(spark, path)
    return at.unique_attribution(r.support_requests, r.customers, r.subscriptions, r.plans)


def next_subscription_asof(spark: SparkSession, path: str) -> DataFrame:
    """Per known-plan period, the first period on the same phone starting on a later day."""
    r = read_tables(spark, path)
    return tp.next_subscription_asof_report(r.subscriptions, r.plans)


def subscription_sequence(spark: SparkSession, path: str) -> DataFrame:
    """Previous and next period on each phone under both successor orderings."""
    r = read_tables(spark, path)
    return tp.subscription_sequence(r.subscriptions, r.phone_number, r.plans)


def lifecycle_classification(spark: SparkSession, path: str) -> DataFrame:
    """Renewed, returned, churned or still active: the outcome of each period."""
    return tp.lifecycle_classification(Star.read(spark, path).fact_subscription_outcome())


def plan_change_classification(spark: SparkSession, path: str) -> DataFrame:
    """Whether each period's successor kept, raised or lowered the plan."""
    r = read_tables(spark, path)
    return tp.plan_change_classification(r.subscriptions, r.phone_number, r.plans)


def phone_history(spark: SparkSession, path: str) -> DataFrame:
    """Per phone: period count, first start, last end, renewals, returns and largest gap."""
    r = read_tables(spark, path)
    return tp.phone_history(r.subscriptions, r.plans)


def latest_per_key(spark: SparkSession, path: str) -> DataFrame:
    """Per phone, its latest period and its latest attributed support request."""
    star = Star.read(spark, path)
    r = star.raw
    history = tp.phone_history_with_latest(r.subscriptions, r.plans)
    rollups = fx.support_rollups_with_latest(star.fact_customer_support_impact())
    return fx.latest_per_key(history, rollups)


def support_rollups(spark: SparkSession, path: str) -> DataFrame:
    """Per phone, the count, variety and time span of its attributed support requests."""
    return fx.support_rollups(Star.read(spark, path).fact_customer_support_impact())


# ---------------------------------------------------------------- validation

def row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows stored in each raw table."""
    return q.row_counts(read_tables(spark, path))


def table_preview(spark: SparkSession, path: str) -> DataFrame:
    """The first ten customers by id."""
    return q.table_preview(read_tables(spark, path).customers, "customer_id", 10)


def key_cardinality(spark: SparkSession, path: str) -> DataFrame:
    """Rows against distinct values of each identifying column."""
    return q.key_cardinality(read_tables(spark, path))


def null_profile(spark: SparkSession, path: str) -> DataFrame:
    """Nulls per column of the customer, phone, subscription and payment tables."""
    return q.null_profile(read_tables(spark, path))


def duplicate_keys(spark: SparkSession, path: str) -> DataFrame:
    """Values of must-be-unique columns held by more than one row."""
    return q.duplicate_keys(read_tables(spark, path))


def orphan_keys(spark: SparkSession, path: str) -> DataFrame:
    """Child rows whose reference is null or names no parent."""
    return q.orphan_keys(read_tables(spark, path))


def registered_before_birth(spark: SparkSession, path: str) -> DataFrame:
    """Customers registered before their date of birth."""
    return q.registered_before_birth(read_tables(spark, path).customers)


def underage_customers(spark: SparkSession, path: str) -> DataFrame:
    """Customers younger than 16 when they registered."""
    return q.underage_customers(read_tables(spark, path).customers)


def activation_before_registration(spark: SparkSession, path: str) -> DataFrame:
    """Phones activated before their owner registered."""
    r = read_tables(spark, path)
    return q.activation_before_registration(r.phone_number, r.customers)


def phones_per_customer(spark: SparkSession, path: str) -> DataFrame:
    """Phones per owner id, most first."""
    return q.phones_per_customer(read_tables(spark, path).phone_number)


def phone_count_histogram(spark: SparkSession, path: str) -> DataFrame:
    """How many customers own one, two, three or more phones."""
    return q.phone_count_histogram(read_tables(spark, path).phone_number)


def inverted_subscription_range(spark: SparkSession, path: str) -> DataFrame:
    """Periods that end before they start."""
    return q.inverted_subscription_range(read_tables(spark, path).subscriptions)


def subscription_owner_mismatch(spark: SparkSession, path: str) -> DataFrame:
    """Periods subscribed by someone other than the phone's owner."""
    r = read_tables(spark, path)
    return q.subscription_owner_mismatch(r.subscriptions, r.phone_number)


def invalid_payment_method(spark: SparkSession, path: str) -> DataFrame:
    """Payments with a method outside the five accepted ones."""
    return q.invalid_payment_method(read_tables(spark, path).payments)


def non_positive_payment(spark: SparkSession, path: str) -> DataFrame:
    """Payments of zero or less."""
    return q.non_positive_payment(read_tables(spark, path).payments)


def payment_amount_stats(spark: SparkSession, path: str) -> DataFrame:
    """Largest, smallest and mean payment amount."""
    return q.payment_amount_stats(read_tables(spark, path).payments)


def payment_customer_mismatch(spark: SparkSession, path: str) -> DataFrame:
    """Payments made by someone other than the period's subscriber."""
    r = read_tables(spark, path)
    return q.payment_customer_mismatch(r.payments, r.subscriptions)


def payment_before_start(spark: SparkSession, path: str) -> DataFrame:
    """Payments dated before their period starts."""
    r = read_tables(spark, path)
    return q.payment_before_start(r.payments, r.subscriptions)


def payment_price_mismatch(spark: SparkSession, path: str) -> DataFrame:
    """Payments that differ from the plan's list price."""
    r = read_tables(spark, path)
    return q.payment_price_mismatch(r.payments, r.subscriptions, r.plans)


def csr_headcount(spark: SparkSession, path: str) -> DataFrame:
    """Support staff per employment type."""
    return q.csr_headcount(read_tables(spark, path).customer_service_rep)


def request_type_counts(spark: SparkSession, path: str) -> DataFrame:
    """Requests per request type, most first."""
    return q.request_type_counts(read_tables(spark, path).support_requests)


def closed_before_open(spark: SparkSession, path: str) -> DataFrame:
    """Requests closed before they were opened."""
    return q.closed_before_open(read_tables(spark, path).support_requests)


def schema_profile(spark: SparkSession, path: str) -> DataFrame:
    """Each declared column with its type and length limit against the longest value seen."""
    return q.schema_profile(spark, read_tables(spark, path))


# ---------------------------------------------------------------- metrics

def churn_rate_by_plan(spark: SparkSession, path: str) -> DataFrame:
    """Renewal, return and churn rates per plan: the package's headline report."""
    return mx.churn_rate_by_plan(Star.read(spark, path).fact_subscription_outcome())


def lifecycle_rates(spark: SparkSession, path: str) -> DataFrame:
    """Overall renewal, return and churn rates over periods that can be judged."""
    return mx.lifecycle_rates(Star.read(spark, path).fact_subscription_outcome())


def lifecycle_by_entity(spark: SparkSession, path: str) -> DataFrame:
    """Renewal, return and churn rates per customer, phone and plan."""
    return mx.lifecycle_by_entity(Star.read(spark, path).fact_subscription_outcome())


def plan_transition_matrix(spark: SparkSession, path: str) -> DataFrame:
    """How periods of each plan move to their successor's plan."""
    return mx.plan_transition_matrix(Star.read(spark, path).fact_subscription_outcome())


def revenue_totals(spark: SparkSession, path: str) -> DataFrame:
    """Total revenue with all, paid and payment counts."""
    return mx.revenue_totals(Star.read(spark, path).fact_subscription_payment())


def revenue_by_entity(spark: SparkSession, path: str) -> DataFrame:
    """Revenue and paid periods per customer, phone and plan."""
    return mx.revenue_by_entity(Star.read(spark, path).fact_subscription_payment())


def payment_method_distribution(spark: SparkSession, path: str) -> DataFrame:
    """Payments, amount and share per payment method."""
    return mx.payment_method_distribution(Star.read(spark, path).fact_subscription_payment())


def revenue_leakage_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Revenue owed at list price against revenue received, per month of period start."""
    star = Star.read(spark, path)
    return mx.revenue_leakage_by_month(star.fact_subscription_payment(), star.raw.plans)


def monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Payments and revenue per payment month and plan."""
    return mx.monthly_revenue(Star.read(spark, path).fact_subscription_payment())


def plan_popularity_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Periods started and revenue received per plan in 2024, each ranked."""
    star = Star.read(spark, path)
    return mx.plan_popularity_revenue(star.fact_subscription_payment(), star.dim_plan(), 2024)


def subscription_start_end_trend(spark: SparkSession, path: str) -> DataFrame:
    """Periods starting and ending per calendar month, empty months included."""
    star = Star.read(spark, path)
    return mx.subscription_start_end_trend(star.fact_subscription_payment(), star.dim_date())


def payment_method_by_age_group(spark: SparkSession, path: str) -> DataFrame:
    """Payments in 2024 per age group and method, with each group's preferred method."""
    star = Star.read(spark, path)
    return mx.payment_method_by_age_group(star.fact_subscription_payment(), star.raw.customers, 2024)


def registrations_by_age_group(spark: SparkSession, path: str) -> DataFrame:
    """Registrations per age group in 2023 and 2024 and the change."""
    return mx.registrations_by_age_group(Star.read(spark, path).dim_customer(), 2023, 2024)


def registrations_by_year(spark: SparkSession, path: str) -> DataFrame:
    """Registrations per year and growth over the previous year."""
    return mx.registrations_by_year(Star.read(spark, path).dim_customer())


def request_type_resolution(spark: SparkSession, path: str) -> DataFrame:
    """Requests per type, their share and mean hours to close."""
    return mx.request_type_resolution(Star.read(spark, path).fact_support_request())


def workload_by_employment_type(spark: SparkSession, path: str) -> DataFrame:
    """Requests handled by full-time against part-time staff."""
    star = Star.read(spark, path)
    return mx.workload_by_employment_type(star.fact_support_request(), star.dim_csr())


def support_volume_trend(spark: SparkSession, path: str) -> DataFrame:
    """Requests and distinct customers per month opened."""
    return mx.support_volume_trend(Star.read(spark, path).fact_support_request())


def csr_workload_resolution(spark: SparkSession, path: str) -> DataFrame:
    """Requests and mean minutes to close per agent and per agent and type."""
    star = Star.read(spark, path)
    return mx.csr_workload_resolution(star.fact_support_request(), star.dim_csr())


def csr_first_contact_resolution(spark: SparkSession, path: str) -> DataFrame:
    """Per agent, the share of judged requests not followed by another from the customer within 7 days."""
    star = Star.read(spark, path)
    return mx.csr_first_contact_resolution(star.raw.support_requests, star.dim_csr(), star.cutoff)


def support_impact_rates(spark: SparkSession, path: str) -> DataFrame:
    """Outcome rates of expired periods that received attributed support, each counted once."""
    return mx.support_impact_rates(Star.read(spark, path).fact_customer_support_impact())


def support_before_churn(spark: SparkSession, path: str) -> DataFrame:
    """Share of expired periods with attributed support in their last 30 days, per lifecycle outcome."""
    star = Star.read(spark, path)
    return mx.support_before_expiry(star.fact_subscription_outcome(), star.fact_customer_support_impact())


def request_type_vs_lifecycle(spark: SparkSession, path: str) -> DataFrame:
    """Attributed requests by request type and the outcome of their period."""
    return mx.request_type_vs_lifecycle(Star.read(spark, path).fact_customer_support_impact())


def plan_change_after_support(spark: SparkSession, path: str) -> DataFrame:
    """Attributed requests by request type and the plan move that followed."""
    return mx.plan_change_after_support(Star.read(spark, path).fact_customer_support_impact())


def support_by_age_group(spark: SparkSession, path: str) -> DataFrame:
    """Requests, customers and mean minutes to resolve per age group."""
    return mx.support_by_age_group(request_enrichment(spark, path))


def support_contact_segments(spark: SparkSession, path: str) -> DataFrame:
    """Customers per contact status and frequency group."""
    return mx.support_contact_segments(Star.read(spark, path).customer_request_summary())


def phone_support_retention(spark: SparkSession, path: str) -> DataFrame:
    """Current phone status by level of attributed support."""
    return mx.phone_support_retention(Star.read(spark, path).phone_subscription_summary())


def latest_request_type_mix(spark: SparkSession, path: str) -> DataFrame:
    """Phones and churned phones by the type of their latest attributed request."""
    return mx.latest_request_type_mix(Star.read(spark, path).phone_subscription_summary())


def top_support_customers(spark: SparkSession, path: str) -> DataFrame:
    """The twenty customers who contacted support most (ties included)."""
    return mx.top_support_customers(Star.read(spark, path).customer_request_summary(), 20)


# ---------------------------------------------------------------- integrity, snapshots, publishing

def _folder(spark: SparkSession, name: str, out_path: str | None) -> str:
    """The caller's folder for a job's output, else one of its own under the session's shared checkpoint folder."""
    return (out_path or f"{checkpoint_root(spark)}/churnscope/{name}/{uuid.uuid4().hex}").rstrip("/")


def integrity_gate(spark: SparkSession, path: str, out_path: str | None = None) -> DataFrame:
    """Evaluate every declared constraint; writes violations, clean tables and quarantine."""
    return ig.apply_integrity_gate(read_tables(spark, path), _folder(spark, "integrity_gate", out_path))


def cascade_delete(spark: SparkSession, path: str, out_path: str | None = None) -> DataFrame:
    """Delete customers registered before 2022-04-01 and plan PLF028 with all dependants.

    Writes the new snapshot of all seven tables and returns its surviving
    (table_name, row_key) pairs read back from the written snapshot; the
    input tables are left unchanged.
    """
    raw = read_tables(spark, path)
    deletions = {
        "customers": raw.customers.where(F.col("registration_date") < F.lit(dt.date(2022, 4, 1))).select("customer_id"),
        "plans": raw.plans.where(F.col("plan_id") == "PLF028").select("plan_id"),
    }
    out = _folder(spark, "cascade_delete", out_path)
    ig.write_snapshot(ig.cascade_delete(raw, deletions), out)
    return ig.surviving_keys(read_tables(spark, out))


def repair_raw_tables(spark: SparkSession, path: str, out_path: str | None = None) -> DataFrame:
    """Write a copy of the seven tables with mended spellings and without repeats; list every changed value."""
    raw = read_tables(spark, path)
    ig.write_snapshot(rp.repaired_tables(raw), _folder(spark, "repair_raw_tables", out_path))
    return rp.repaired_values(raw)


def publish_version(star: Star, out_path: str) -> None:
    """Write the eleven relations of a star and make them the newest version under ``out_path``."""
    folder = pub.new_version_folder(out_path)
    relations = star.relations()
    relations.pop("phone_subscription_summary")
    pub.publish_relations(star.spark, relations, folder)
    # The phone summary rolls up the attribution fact: build it from the
    # published copy instead of attributing every request a second time.
    impact = star.spark.read.parquet(f"{folder}/fact_customer_support_impact")
    pub.publish_relations(star.spark, {"phone_subscription_summary": star.phone_subscription_summary(impact)}, folder)
    pub.commit_version(star.spark, out_path, folder)


def publish_star(spark: SparkSession, path: str, out_path: str | None = None) -> DataFrame:
    """Publish the five dimensions and six facts (one shared cutoff) as a new version and register them as views.

    Without ``out_path`` versions follow each other in one folder under the
    session's shared checkpoint folder.
    """
    out = out_path or f"{checkpoint_root(spark)}/churnscope/star"
    publish_version(Star.read(spark, path), out)
    return pub.register_views(pub.read_version(spark, out))


def refresh_star(spark: SparkSession, path: str, out_path: str) -> DataFrame:
    """Publish the star of the tables as they are now and report what changed in each relation.

    ``out_path`` is the folder given to ``publish_star``. Readers see the old
    version until the new one is complete. A later cutoff also revises phones
    and periods without new rows, so every relation is built anew.
    """
    before = pub.read_version(spark, out_path)
    publish_version(Star.read(spark, path), out_path)
    return pub.compare_versions(before, pub.read_version(spark, out_path))


def validation_report(spark: SparkSession, path: str, out_path: str | None = None) -> DataFrame:
    """Run every data-quality check, write offending rows per check and a summary row per check."""
    return pub.validation_report(spark, read_tables(spark, path), _folder(spark, "validation_report", out_path))


def shareable_extract(spark: SparkSession, path: str, out_path: str | None = None, secret: str | None = None) -> DataFrame:
    """Write a copy of the seven tables without personal data and return a profile of its columns.

    Ids become tokens that only someone with ``secret`` can make again; without
    one, a random secret is used once and forgotten.
    """
    out = _folder(spark, "shareable_extract", out_path)
    return sh.write_extract(spark, read_tables(spark, path), out, secret or secrets.token_hex(32))


# ---------------------------------------------------------------- customers and revenue over time

def linked_customer_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Groups of customer accounts that share an e-mail address or a telephone number."""
    checkpoint_root(spark)  # points checkpoint() at the shared folder
    r = read_tables(spark, path)
    return ac.linked_accounts(r.customers, r.phone_number)


def earned_revenue_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Revenue per month of service, beside what was received and the balance still to be served."""
    return rv.earned_revenue_by_month(Star.read(spark, path).fact_subscription_payment())


def recurring_revenue_movement(spark: SparkSession, path: str) -> DataFrame:
    """Phones and recurring revenue won, lost and changed from month end to month end."""
    star = Star.read(spark, path)
    return rv.recurring_revenue_movement(star.fact_subscription_outcome(), star.cutoff)


# ---------------------------------------------------------------- approximate summaries

def approx_support_customers_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Requests and estimated distinct customers per month (HyperLogLog++)."""
    return mx.approx_support_customers_by_month(Star.read(spark, path).fact_support_request())


def approx_resolution_percentiles(spark: SparkSession, path: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile minutes to close per type."""
    return mx.approx_resolution_percentiles(Star.read(spark, path).fact_support_request())


# ---------------------------------------------------------------- retention analytics

def renewal_spells(spark: SparkSession, path: str) -> DataFrame:
    """Unbroken chains of immediate renewals on each phone, measured."""
    return an.renewal_spells(Star.read(spark, path).fact_subscription_outcome())


def cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    """Share of each first-subscription-month cohort of phones still subscribed k months on."""
    star = Star.read(spark, path)
    return an.cohort_retention(star.fact_subscription_outcome(), star.cutoff)


def active_subscriptions_daily(spark: SparkSession, path: str) -> DataFrame:
    """Active periods, phones and customers on every day up to the cutoff."""
    star = Star.read(spark, path)
    return an.active_subscriptions_daily(star.fact_subscription_outcome(), star.cutoff)


def plan_switch_revenue_impact(spark: SparkSession, path: str) -> DataFrame:
    """Phone revenue in the 90 days before and after upgrades, downgrades and other plan moves."""
    star = Star.read(spark, path)
    r = star.raw
    moves = an.plan_moves(r.subscriptions, r.phone_number, r.plans)
    return an.plan_switch_revenue_impact(moves, star.fact_subscription_payment(), star.cutoff)


def customer_360(spark: SparkSession, path: str) -> DataFrame:
    """One row per customer: phones, periods, revenue, support contact and phone status."""
    star = Star.read(spark, path)
    return an.customer_360(star.raw.customers, star.raw.phone_number, star.fact_subscription_payment(),
                           star.customer_request_summary(), star.phone_subscription_summary())


def subscription_survival(spark: SparkSession, path: str) -> DataFrame:
    """Per plan, the share of unbroken subscriptions still renewing after each cycle."""
    return an.subscription_survival(Star.read(spark, path).fact_subscription_outcome())


# ---------------------------------------------------------------- support and retention

def payment_delay_by_method(spark: SparkSession, path: str) -> DataFrame:
    """How long after a period's start it is paid, per method and age group, with habitual late payers."""
    star = Star.read(spark, path)
    return mx.payment_delay_by_method(star.fact_subscription_payment(), star.raw.customers)


def first_contact_resolution_by_type(spark: SparkSession, path: str) -> DataFrame:
    """Share of requests without a further one within a week, per type and month."""
    star = Star.read(spark, path)
    return mx.first_contact_resolution_by_type(star.fact_support_request(), star.cutoff)


def support_effect_on_churn(spark: SparkSession, path: str) -> DataFrame:
    """Churn after each type of request against like periods without any."""
    star = Star.read(spark, path)
    return mx.support_effect_on_churn(star.fact_subscription_outcome(), star.fact_customer_support_impact(),
                                      star.raw.subscriptions)


def request_type_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Request sequences most common on churned phones, beside their share on active ones."""
    checkpoint_root(spark)  # points checkpoint() at the shared folder
    star = Star.read(spark, path)
    return mx.request_type_sequences(star.fact_customer_support_impact(), star.phone_subscription_summary())


def support_demand_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Daily requests per type: four weeks ahead, and a test on the last four."""
    checkpoint_root(spark)  # points checkpoint() at the shared folder
    star = Star.read(spark, path)
    return fc.support_demand_forecast(star.raw.support_requests, star.cutoff)


# ---------------------------------------------------------------- churn propensity

def _fitted_churn_model(spark: SparkSession, path: str):
    """The churn model fitted on judged periods, and the feature rows stored under the shared checkpoint folder."""
    from churnscope.plans import churn_model as cm  # MLlib loads only for the model jobs

    checkpoint_root(spark)  # points checkpoint() at the shared folder
    star = Star.read(spark, path)
    features = cm.period_features(star.fact_subscription_outcome(), star.fact_subscription_payment(),
                                  star.fact_customer_support_impact(), star.raw.customers)
    features = features.checkpoint()
    return cm.train_churn_model(features), features


def churn_model(spark: SparkSession, path: str) -> DataFrame:
    """Fit the churn model on judged periods and score every period active at the cutoff."""
    from churnscope.plans import churn_model as cm

    model, features = _fitted_churn_model(spark, path)
    return cm.score_active(model, features)


def renewal_forecast_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Expected churns and renewals per month of the periods still running at the cutoff, from the churn model."""
    from churnscope.plans import churn_model as cm

    model, features = _fitted_churn_model(spark, path)
    return cm.renewal_forecast_by_month(model, features)
