"""Jobs that derive features, labels and churn metrics from the transaction history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import history, intervals, subscriptions
from lapsewatch.operators.subscriptions import GRACE_DAYS
from lapsewatch.plans.default_days import LABEL_CUTOFF
from lapsewatch.sources.inputs import Inputs, Source
from lapsewatch.sources.part_files import read_interval_parts, write_interval_parts
from lapsewatch.sources.store import Store


def subscription_interval_features(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Compute the nine renewal, suspension and early-renewal features for each member.

    Writes `interval_features` as headerless part files in the format expected by training, and
    returns the rows read back from those files.
    """
    table = Store(spark, output_dir).table("interval_features")
    write_interval_parts(
        intervals.interval_features(Inputs(spark, source).transactions), table
    )
    return read_interval_parts(spark, table.path)


def member_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each member's transactions, numbered newest first, with renewal and suspension flags."""
    return history.build_member_history(Inputs(spark, source).transactions)


def latest_transaction(spark: SparkSession, source: Source) -> DataFrame:
    """Return each member's latest transaction, which is the source of the payment features."""
    return history.get_latest_transactions(Inputs(spark, source).transactions)


def renewal_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the days between each member's auto-renewals, working backward from the latest transaction."""
    return intervals.compute_event_gaps(Inputs(spark, source).transactions, "renewal")


def suspension_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the days between each member's cancellations or manual payments, backward from the latest transaction."""
    return intervals.compute_event_gaps(
        Inputs(spark, source).transactions, "suspension"
    )


def early_renewal_days(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the days remaining on earlier subscriptions when the member transacted again."""
    return intervals.compute_early_renewal_gaps(Inputs(spark, source).transactions)


def interval_deviations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the count, mean and standard deviation of each gap type per member."""
    return intervals.compute_interval_deviations(Inputs(spark, source).transactions)


def lapse_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Compute how long each member's subscription lapsed before they resubscribed."""
    return intervals.compute_lapse_lengths(Inputs(spark, source).transactions)


def current_subscription(spark: SparkSession, source: Source) -> DataFrame:
    """Return the start date, expiry date, length and expiry month of each member's latest subscription."""
    return subscriptions.current_subscription(Inputs(spark, source).transactions)


def derive_churn_labels(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = LABEL_CUTOFF,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Derive churn labels for members active on `as_of`, based on whether they renewed within the grace period.

    Writes `derived_labels`, whose path can be passed to any job as its `churn_labels` input.
    """
    labels_df = subscriptions.derive_labels(
        Inputs(spark, source).transactions, as_of, grace_days
    )
    return Store(spark, output_dir).publish("derived_labels", labels_df)


def subscription_spells(
    spark: SparkSession, source: Source, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Sessionize each member's history into continuous spells, splitting on gaps longer than the grace period."""
    return subscriptions.build_subscription_spells(
        Inputs(spark, source).transactions, grace_days
    )


def subscription_survival(
    spark: SparkSession, source: Source, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Estimate Kaplan-Meier survival for new and returning members, treating ongoing spells as right-censored."""
    return subscriptions.estimate_spell_survival(
        Inputs(spark, source).transactions, grace_days
    )


def monthly_churn_rates(
    spark: SparkSession, source: Source, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Compute monthly churn rates from the counts of expiring and non-renewed subscriptions."""
    return subscriptions.compute_monthly_churn_rates(
        Inputs(spark, source).transactions, grace_days
    )


def win_back_rates(
    spark: SparkSession, source: Source, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Compute the win-back rate and mean time to resubscribe for each churn month."""
    return subscriptions.compute_win_back_rates(
        Inputs(spark, source).transactions, grace_days
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute month-end retention rates for each monthly cohort of new subscribers."""
    return subscriptions.compute_cohort_retention(Inputs(spark, source).transactions)
