"""Helpers for inspecting Spark query plans."""

import io
from contextlib import redirect_stdout


def physical_plan(df, mode="formatted"):
    """Return the output of `explain`. After an action on the DataFrame, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()
