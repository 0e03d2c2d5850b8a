"""Persistent log of translated questions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_format

from tablewright.functions.dates import utc_date
from tablewright.sources.outputs import OutputFolder
from tablewright.streaming.sinks import AppendTable

_RECORD_FIELDS = {
    "question_id": "bigint",
    "asked_at": "timestamp",
    "log_date": "date",
    "dataset_name": "string",
    "question_text": "string",
    "intent": "string",
    "predicted_columns": "array<string>",
    "confidence": "double",
}


class PredictionLog:
    """Prediction records, partitioned by month and sorted by day so that date-range reads skip other days.

    Daily partitions would split every batch with late-arriving rows into dozens of small files.
    """

    def __init__(self, folder: OutputFolder):
        schema = ", ".join(f"{name} {ddl}" for name, ddl in _RECORD_FIELDS.items())
        self.table = AppendTable(
            folder, "prediction_log", schema, partition="log_month"
        )

    def append(self, translations_df: DataFrame, batch_id: int) -> None:
        records_df = translations_df.withColumn(
            "log_date", utc_date("asked_at")
        ).select(*_RECORD_FIELDS)
        rebalanced_df = records_df.withColumn(
            "log_month", date_format("log_date", "yyyy-MM")
        ).hint("rebalance", "log_month")
        self.table.append(
            rebalanced_df.sortWithinPartitions("log_month", "log_date"), batch_id
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def read_days(self, start_date: date, end_date: date) -> DataFrame:
        """Read the records for questions asked between ``start_date`` and ``end_date``, inclusive."""
        month_indices = range(
            start_date.year * 12 + start_date.month - 1,
            end_date.year * 12 + end_date.month,
        )
        months = [f"{index // 12:04d}-{index % 12 + 1:02d}" for index in month_indices]
        return self.table.read_partitions(months).filter(
            col("log_date").between(start_date, end_date)
        )
