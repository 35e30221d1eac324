"""Write observer screens to a table."""

from pyspark.sql import DataFrame

from tickloom.operators.clocks import clock_offsets
from tickloom.operators.screens import get_final_screens
from tickloom.sources.versioned import VersionedTable


def write_screens(
    polls: DataFrame, probes: DataFrame, writes: DataFrame, path: str
) -> VersionedTable:
    """Compute each observer's clock offset once and overwrite the table at ``path`` with their final screens."""
    screens = get_final_screens(polls, clock_offsets(probes), writes)
    table = VersionedTable(polls.sparkSession, path, screens.schema)
    table.replace(screens)
    return table
