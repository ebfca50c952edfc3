"""Run each query once per dataset and share the cached result across tests."""

import inspect
from concurrent.futures import Executor, Future, wait
from pathlib import Path

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratecast.operators import lookups
from ratecast.plans.catalog import QUERIES
from tests.support import assert_same_rows, physical_plan

# The "other" config uses different input splits and shuffle partitions, and disables broadcast joins.
SPARK_CONFIGS = {
    "usual": {},
    "other": {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxPartitionBytes": "20k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        lookups.BROADCAST_LIMIT_SETTING: "0",
    },
}


class ConcurrentQueryRunner:
    """Runs queries concurrently, since query planning dominates the runtime on small tables."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_root: Path,
        pool: Executor,
        steps: list[DataFrame],
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = output_root
        self.pool = pool
        self.runs: dict[tuple[str, str], Future[pa.Table]] = {}
        self.steps = steps

    def start(self, *names: str, twice: bool = False) -> None:
        """Submit queries that haven't been started. If ``twice`` is set, also run them with the "other" config."""
        for name in names:
            for config_name in SPARK_CONFIGS if twice else ["usual"]:
                if (name, config_name) not in self.runs:
                    self.runs[name, config_name] = self.pool.submit(
                        self._run, name, config_name
                    )

    def arrow(self, name: str) -> pa.Table:
        """Wait for a query to finish and return its result as an Arrow table."""
        return self.runs[name, "usual"].result()

    def pandas(self, name: str) -> pd.DataFrame:
        """Wait for a query to finish and return its result as a pandas DataFrame."""
        return self.arrow(name).to_pandas()

    def repeatable(self, name: str) -> pd.DataFrame:
        """Return a query's result after asserting that it is the same under both Spark configs."""
        assert_same_rows(self.runs[name, "other"].result(), self.arrow(name))
        return self.pandas(name)

    def plans(self) -> list[str]:
        """Return the physical plans of all query results and materialized intermediate DataFrames."""
        wait(self.runs.values())
        return [physical_plan(df) for df in self.steps]

    def out_dir(self, name: str, config_name: str = "usual") -> Path:
        """Return the output directory for a query."""
        return self.folder / config_name / name

    def _run(self, name: str, config_name: str) -> pa.Table:
        session = self.spark.newSession()
        for key, value in SPARK_CONFIGS[config_name].items():
            session.conf.set(key, value)
        writes_output = "out_dir" in inspect.signature(QUERIES[name]).parameters
        options = (
            {"out_dir": str(self.out_dir(name, config_name))} if writes_output else {}
        )
        result_df = QUERIES[name](session, self.data_dir, **options)
        self.steps.append(result_df)
        return result_df.toArrow()
