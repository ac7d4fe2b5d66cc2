"""Fault injection helpers that fail a flow between writing a batch and committing it."""

import dataclasses

import pytest
from pyspark.sql import DataFrame

from kerbline.streaming.flows import Flow, run_flows
from kerbline.tables.folders import append_files


def fail_before_commit(flow: Flow) -> None:
    """Write the flow's next batch in full, then fail before it is committed."""

    def write_and_fail(batch_df: DataFrame, batch_id: int) -> None:
        flow.sink(batch_df, batch_id)
        raise ConnectionError("failure made up for the test")

    with pytest.raises(ConnectionError):
        run_flows(dataclasses.replace(flow, sink=write_and_fail))


def interrupt_next_batch(flow: Flow) -> bool:
    """Fail a file-sink flow after writing its next batch; return False if no batch is pending."""

    def write_files_and_fail(batch_df: DataFrame, _: int) -> None:
        append_files(batch_df, flow.sink)
        raise ConnectionError("failure made up for the test")

    try:
        run_flows(dataclasses.replace(flow, sink=write_files_and_fail))
    except ConnectionError:
        return True
    return False
