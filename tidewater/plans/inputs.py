"""Loading the platform's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.schemas import read_table
from tidewater.session import configure


class Inputs:
    """Lazy accessors for the tables stored in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def changes(self) -> DataFrame:
        return self.table("customer_changes")

    @property
    def raw_orders(self) -> DataFrame:
        return self.table("orders_raw")

    @property
    def customer_state(self) -> DataFrame:
        return self.table("customer_state")

    @property
    def rejections(self) -> DataFrame:
        return self.table("rejections")

    @property
    def doc_events(self) -> DataFrame:
        return self.table("doc_events")

    @property
    def order_files(self) -> DataFrame:
        return self.table("order_files")

    @property
    def api_responses(self) -> DataFrame:
        return self.table("api_responses")

    @property
    def column_policies(self) -> DataFrame:
        return self.table("column_policies")
