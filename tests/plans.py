"""Helpers for inspecting DataFrame physical plans."""

import re
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
SINGLE_PARTITION_WINDOW_PATTERN = r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans():
    """Capture the plan of every Parquet write (tables and scratch data) from any thread during a ``with`` block."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def assert_scalable_plan(plan: str) -> None:
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert not re.search(SINGLE_PARTITION_WINDOW_PATTERN, plan)
