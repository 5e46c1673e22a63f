"""Helpers for measuring how many rows a query scans."""


def count_scanned_rows(df) -> int:
    """Return the total number of rows output by the Parquet scans in the physical plan of ``df``.

    The DataFrame must already have been collected, and planned with adaptive query execution disabled.
    """
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )
