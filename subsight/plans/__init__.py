"""Report jobs: each takes a session and the folder holding the raw tables,
runs one report with its default parameters (overridable by keyword) and
returns the result DataFrame; given ``output`` it also writes the report as
a Parquet table, replacing any earlier run."""
