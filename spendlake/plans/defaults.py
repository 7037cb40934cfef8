"""Default parameters of the jobs (each can be overridden per call)."""

# Time stamped on rows written by a load when none is given.
BATCH_TS = "2024-04-02T02:00:00Z"
# Run date of the daily loads: they read data for the day before it.
RUN_DATE = "2024-03-20"
# Account of the single-account AWS load.
ACCOUNT = "aws_00_0"
# Date range of the top-services dashboard panel, both ends inclusive.
RANGE_FROM = "2024-03-01"
RANGE_TO = "2024-03-16"
# Number of services the top-services panel shows.
TOP_K = 5
# Row limit of the region and source dashboard panels.
PANEL_LIMIT = 50
# Instant at which the clean table is reconstructed by the as-of report.
AS_OF = "2024-02-15T00:00:00Z"
# Landing cut-off after which export lines count as newly arrived.
LATE_CUTOFF = "2024-03-10T00:00:00Z"
# Calendar covered by the missing-days report.
CALENDAR_FROM = "2024-01-01"
CALENDAR_TO = "2024-03-31"
