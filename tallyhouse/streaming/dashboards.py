"""Streaming daily aggregates over transactions. Each table has one row per day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnull, to_date, trim

from tallyhouse.functions.dates import read_date
from tallyhouse.functions.numbers import AMOUNT_TYPE, MONEY_TOTAL_TYPE, sum_money
from tallyhouse.functions.text import is_blank, normalize_business_id
from tallyhouse.operators.cleansing import cleanse
from tallyhouse.operators.rows import get_latest_per_key, union_all
from tallyhouse.operators.staging import stage
from tallyhouse.plans.star import with_date_and_amount
from tallyhouse.retail import PRICE_REPAIR, QUANTITY_REPAIR, TRANSACTIONS
from tallyhouse.run import Run
from tallyhouse.sources.schemas import DATE, INT, LONG, ROW_ID, TEXT, TIME, build_schema
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.recall import RecordHistory
from tallyhouse.streaming.runner import StreamJob

# A sale is late if it is recorded more than this many days after its transaction date.
LATE_AFTER_DAYS = 1

DAILY_QUALITY = build_schema(
    arrival_date=DATE,
    row_count=LONG,
    rejected_count=LONG,
    bad_quantity_count=LONG,
    bad_price_count=LONG,
    bad_date_count=LONG,
    late_count=LONG,
)

DAILY_REVENUE = build_schema(
    transaction_date=DATE, transaction_count=LONG, units=LONG, revenue=MONEY_TOTAL_TYPE
)

_TRANSACTION_VERSION = build_schema(
    ROW_ID,
    record_key=TEXT,
    created_timestamp=TIME,
    transaction_date=DATE,
    quantity=INT,
    amount=AMOUNT_TYPE,
)


class DailyQuality(StreamJob):
    """Counts rejected, repaired and late transactions by the date they were recorded."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = Table(spark, folder, "daily_quality", DAILY_QUALITY)

    def prepare(self, raw: DataFrame) -> DataFrame:
        rows = raw.withColumns(
            {
                "arrival_date": to_date("created_timestamp"),
                "sale_date": read_date(trim("transaction_date")),
                "rejected": is_blank("transaction_id"),
            }
        )
        violations = {
            "bad_quantity_count": ~QUANTITY_REPAIR.accepts(col("quantity")),
            "bad_price_count": ~PRICE_REPAIR.accepts(col("unit_price")),
            "bad_date_count": isnull("sale_date"),
            "late_count": datediff("arrival_date", "sale_date") > LATE_AFTER_DAYS,
        }
        return rows.groupBy("arrival_date").agg(
            count("*").alias("row_count"),
            count_if("rejected").alias("rejected_count"),
            *(
                count_if(~col("rejected") & condition).alias(name)
                for name, condition in violations.items()
            ),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.replace(batch)


class DailyRevenue(StreamJob):
    """Aggregates revenue by transaction date, using only the most recently created version of each transaction.

    A correction retracts the previous version's contribution, even if that version had a different date.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, run: Run) -> None:
        self.run = run
        self.table = Table(spark, folder, "daily_revenue", DAILY_REVENUE)
        self.memory = RecordHistory(
            spark,
            folder,
            "daily_revenue_versions",
            _TRANSACTION_VERSION,
            _get_latest_versions,
        )
        # Batches alternate between two tables, so a replayed batch can still read the totals it started from.
        self.totals = [
            Table(spark, folder, f"daily_revenue_{parity}", DAILY_REVENUE)
            for parity in ("even", "odd")
        ]

    def prepare(self, raw: DataFrame) -> DataFrame:
        record_key = normalize_business_id("transaction_id").alias("record_key")
        cleansed = cleanse(
            stage(raw, TRANSACTIONS, self.run),
            TRANSACTIONS,
            self.run,
            "created_timestamp",
            record_key,
        )
        return self.memory.track(with_date_and_amount(cleansed))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        previous_table = self.totals[(batch_id - 1) % 2]
        current_table = self.totals[batch_id % 2]
        incoming, history = self.memory.remember(batch, batch_id)
        if history is None:
            deltas = [_compute_revenue_deltas(incoming, 1)]
        else:
            deltas = [
                _compute_revenue_deltas(history, -1),
                _compute_revenue_deltas(history.unionByName(incoming), 1),
            ]
        by_date = union_all([previous_table.read(), *deltas]).groupBy(
            "transaction_date"
        )
        totals = by_date.agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.sum("units").alias("units"),
            sum_money("revenue").alias("revenue"),
        )
        current_table.replace(totals.where("transaction_count > 0"))
        self.table.replace(current_table.read())


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return get_latest_per_key(versions, ["record_key"])


def _compute_revenue_deltas(versions: DataFrame, sign: int) -> DataFrame:
    return _get_latest_versions(versions).selectExpr(
        "transaction_date",
        f"{sign} as transaction_count",
        f"{sign} * quantity as units",
        f"{sign} * amount as revenue",
    )
