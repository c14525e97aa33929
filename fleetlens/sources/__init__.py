"""Readers and writers: stored tables, the landed feed, history, summary snapshots, exports."""
