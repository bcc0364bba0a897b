"""The star schema warehouse and the merge jobs that load it."""
