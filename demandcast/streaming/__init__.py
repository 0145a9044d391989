"""Keeping the monthly history current as sales lines arrive: streams and incremental merges."""
