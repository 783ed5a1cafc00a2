"""Audit log severity classification and IP blocking after repeated failed logins."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.functions.numeric import first_match, fill_null
from earshot.functions.utc import utc_date
from earshot.operators.joins import lookup, with_size_stats
from earshot.operators.merge import insert_missing
from earshot.operators.reshape import union_by_name
from earshot.operators.sliding import find_first_bursts
from earshot.plans.ingestion.bronze import with_event_date
from earshot.session import materialize
from earshot.sources.raw import Source, read_table
from earshot.sources.tables import TableSpec
from earshot.sources.warehouse import Warehouse

GRADED_AUDIT_LOG = TableSpec("silver", "graded_audit_log", "event_date")
SECURITY_ALERTS = TableSpec("gold", "security_alerts")

MAX_FAILED_ATTEMPTS = 5
ATTEMPT_WINDOW = timedelta(hours=1)

# Audit event types by severity; unlisted types default to medium.
SEVERITIES = {
    "low": ("login", "logout", "api_access"),
    "high": ("permission_change", "config_change"),
    "critical": ("security_alert",),
}


def failed_attempts(audit_log: DataFrame) -> DataFrame:
    """Return failed logins with a non-null IP address. Duplicate entries are not removed."""
    is_failed_login = (F.col("event_type") == "failed_auth") & F.col(
        "ip_address"
    ).isNotNull()
    return audit_log.filter(is_failed_login).select(
        "audit_id", "ip_address", "event_timestamp"
    )


def blocked_addresses(attempts: DataFrame) -> DataFrame:
    """Return the time each IP address first reached the failed login limit within an hour."""
    bursts = find_first_bursts(
        attempts.distinct(),
        "ip_address",
        "event_timestamp",
        MAX_FAILED_ATTEMPTS,
        ATTEMPT_WINDOW,
    )
    return bursts.toDF("ip_address", "blocked_at", "attempts_in_window")


def audit_severity_alerts(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify audit entries by severity and flag activity from IPs blocked as of the event time.

    Alerting is idempotent: each suspicious entry raises one high-severity alert across reruns.
    """
    audit_log = read_table(spark, source, "audit_events")
    entries = audit_log.select(
        "audit_id", "event_timestamp", "event_type", "tenant_id", "ip_address"
    )
    cases = (
        (F.col("event_type").isin(*types), level) for level, types in SEVERITIES.items()
    )
    blocked_ips = with_size_stats(blocked_addresses(failed_attempts(audit_log)))
    classified = lookup(
        entries.distinct(), blocked_ips, ["ip_address"], traffic=entries
    ).select(
        *entries.columns,
        first_match(cases, "medium").alias("severity"),
        fill_null(F.col("blocked_at") <= F.col("event_timestamp"), False).alias(
            "is_suspicious"
        ),
    )

    warehouse = Warehouse(spark, warehouse_dir)
    published = warehouse.publish(GRADED_AUDIT_LOG, with_event_date(classified)).drop(
        "event_date"
    )
    alerts = published.filter("is_suspicious").select(
        *entries.columns,
        F.lit("SUSPICIOUS_ACTIVITY").alias("alert_type"),
        F.lit("high").alias("severity"),
        F.lit("INVESTIGATE").alias("recommended_action"),
    )
    insert_missing(warehouse.table(SECURITY_ALERTS), alerts, ["audit_id"])
    return published


def daily_security_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily counts of audit entries, failed logins and blocked IP addresses.

    A failed attempt is recent if it is less than an hour before that IP's last failure of the day.
    """
    audit_log = read_table(spark, source, "audit_events")
    report_date = utc_date("event_timestamp").alias("report_date")
    attempts = materialize(
        failed_attempts(audit_log).distinct().select("*", report_date), "attempts"
    )
    keys = ["report_date", "ip_address"]
    last_attempts = attempts.groupBy(*keys).agg(
        F.max("event_timestamp").alias("last_attempt")
    )
    is_recent = F.col("event_timestamp") > F.col("last_attempt") - ATTEMPT_WINDOW
    blocked_ips = blocked_addresses(attempts)
    metric_inputs = {
        "audit_entries": audit_log.select("audit_id", report_date).distinct(),
        "failed_attempts": attempts,
        "recent_failed_attempts": lookup(attempts, last_attempts, keys).filter(
            is_recent
        ),
        "newly_blocked_ips": blocked_ips.withColumn(
            "report_date", utc_date("blocked_at")
        ),
    }
    indicators = union_by_name(
        df.select("report_date", F.lit(1).alias(name))
        for name, df in metric_inputs.items()
    )
    daily_counts = indicators.groupBy("report_date").agg(
        *(F.count(name).alias(name) for name in metric_inputs)
    )
    # An unpartitioned window is safe here because the input has only one row per day.
    cumulative_window = Window.orderBy("report_date")
    return daily_counts.withColumn(
        "blocked_ips", F.sum("newly_blocked_ips").over(cumulative_window)
    )
