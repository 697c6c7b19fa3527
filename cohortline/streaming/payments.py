"""Streaming aggregation of payment files into subscriptions."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortline import schemas
from cohortline.operators.payments import summarize_member_payments
from cohortline.operators.skew import prefilter_by_keys
from cohortline.schemas import LONG, MONEY, TEXT, TIME
from cohortline.sources.manifest import WriteId
from cohortline.sources.warehouse import Warehouse
from cohortline.streaming.changes import ChangeLog
from cohortline.streaming.runtime import Feed, start_aggregation


def live_subscriptions(warehouse: Warehouse) -> ChangeLog:
    """Return the change log of per-member subscriptions maintained by :func:`track_subscriptions`."""
    schema = schemas.columns(
        msno=TEXT,
        user_id=LONG,
        payments=LONG,
        start_ts=TIME,
        plan=TEXT,
        price=MONEY,
        last_expiry_ts=TIME,
    )
    return ChangeLog(warehouse, "live_subscriptions", schema, ["msno"])


def track_subscriptions(
    feed: Feed, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert one subscription row per member in the ID map as payments arrive.

    The state is one row of running totals per member, so the mean price never drifts.
    """
    change_log = live_subscriptions(warehouse)

    def process_batch(changes: DataFrame, write_id: WriteId) -> None:
        mapped = prefilter_by_keys(
            warehouse.id_map.read(), changes.select("msno")
        ).join(changes, "msno")
        change_log.record(
            mapped.withColumnRenamed("last_expiry", "last_expiry_ts"), write_id
        )

    summaries = summarize_member_payments(
        feed.read(warehouse.spark, schemas.PAYMENTS, schemas.OPTIONAL_PAYMENT_COLUMNS)
    )
    return start_aggregation(
        summaries, process_batch, warehouse, "subscriptions", interval
    )
