"""The scheduled run: fetch and land the users endpoint, then refresh.

Steps run in order and the run stops at the first failing step, re-raising
its error after recording which steps completed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import pipeline, refresh
from tidewater.plans.inputs import Inputs
from tidewater.session import new_run_dir
from tidewater.sources.landing import fetch_and_land, http_fetcher

RUN_LOG = "step string, status string, output_rows bigint"


class WorkflowFailed(RuntimeError):
    def __init__(self, step: str, log: list[tuple], cause: BaseException):
        super().__init__(f"step {step} failed: {cause}")
        self.step = step
        self.log = log


def scheduled_run(spark: SparkSession, folder: str, requests: DataFrame,
                  fetcher: Callable[[DataFrame], DataFrame] | None = None,
                  as_of: str = pipeline.AS_OF, landing_root: str | None = None,
                  tables_root: str | None = None) -> DataFrame:
    """Run fetch-and-land, then the full refresh; returns the run log.

    Give every run the same ``tables_root``, so that customers, orders and
    rejections last from one to the next.

    The log has one row per completed step with the rows it produced.
    """
    landing_root = landing_root or new_run_dir(spark, "landing")
    fetcher = fetcher or http_fetcher(timeout=10)
    log: list[tuple] = []
    steps = [
        ("fetch_and_land", lambda: fetch_and_land(requests, landing_root, fetcher)),
        ("full_refresh", lambda: refresh.full_refresh(spark, folder, as_of, tables_root)),
    ]
    for name, step in steps:
        try:
            out = step()
            log.append((name, "succeeded", out.count()))
        except Exception as err:
            raise WorkflowFailed(name, log, err) from err
    return spark.createDataFrame(log, RUN_LOG)


def users_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The endpoint URLs polled so far, as fetch requests."""
    return Inputs(spark, folder).api_responses.select("request_id", "url")
