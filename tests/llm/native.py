"""Assert that an operator runs no Python on the executors, including in its materialized intermediate steps."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame

from tests.plans import assert_scalable_plan, get_physical_plan, written_plans


def assert_native_execution(build_df: Callable[[], DataFrame]) -> None:
    with written_plans() as plans:
        plans.append(get_physical_plan(build_df()))
    for plan in plans:
        assert not re.search("Python|Pandas|InArrow|ExistingRDD", plan)
        assert_scalable_plan(plan)
