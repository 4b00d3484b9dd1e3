"""User-defined state per key across micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def update_state(
    stream: DataFrame,
    keys: Sequence[str],
    fn: Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]],
    output_schema: str,
    state_schema: str,
    timeout: str = GroupStateTimeout.NoTimeout,
) -> DataFrame:
    """Keep caller-defined state per key; ``fn`` sees each key's new rows and its state.

    Only keys with new rows (or an expired timeout, with ``ProcessingTimeTimeout``
    or ``EventTimeTimeout``) are visited in a batch; use a timeout to act on idle keys.
    """
    return stream.groupBy(*keys).applyInPandasWithState(fn, output_schema, state_schema, "update", timeout)
