"""Schemas of the landed payloads and of the zones.

Payload schemas declare every leaf as ``string`` so that a value of an
unexpected JSON type is kept as text and cast explicitly later, instead of
turning the whole record into a parse failure.  Only the fields the loads read
are declared; ``from_json`` then skips everything else without materialising
it.
"""

from pyspark.sql.types import StructType

# One AWS Cost Explorer response (GetCostAndUsage, grouped by SERVICE, REGION).
AWS_RESPONSE_DDL = (
    "ResultsByTime array<struct<"
    "TimePeriod: struct<Start: string, End: string>, "
    "Groups: array<struct<Keys: array<string>, "
    "Metrics: map<string, struct<Amount: string, Unit: string>>>>, "
    "Estimated: string>>"
)

# One line of a GCP billing export (NDJSON), reduced to the fields the loads use.
GCP_LINE_DDL = (
    "service struct<id: string, description: string>, "
    "sku struct<id: string, description: string>, "
    "usage_start_time string, usage_end_time string, "
    "project struct<id: string>, "
    "location struct<region: string>, "
    "export_time string, cost decimal(28,10), currency string"
)

# The same line with what it was reduced by: credits stand beside the cost, not in it.
GCP_CREDIT_LINE_DDL = (
    "cost_type string, credits array<struct<amount: decimal(28,10)>>, " + GCP_LINE_DDL
)

JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

AWS_RESPONSES_DDL = (
    "response_id bigint, account string, run_date date, fetched_at timestamp, "
    "object_key string, body string"
)
GCP_EXPORT_LINES_DDL = "file_path string, line_no bigint, landed_at timestamp, line string"

# Export lines after parsing, times as written.
USAGE_DDL = (
    "file_path string, line_no bigint, landed_at timestamp, usage_start timestamp_ntz, "
    "usage_end timestamp_ntz, service string, project string, region string, sku string, "
    "cost decimal(28,10), currency string, export_time string"
)

RAW_DDL = (
    "id bigint, created_at timestamp, updated_at timestamp, raw_data string, "
    "source_system string, origin string, line_no bigint, valid_json boolean"
)

SPEND_DDL = (
    "start_date date, end_date date, resource_group string, amount decimal(28,10), "
    "source_system string, tags string, region string"
)

CONFORM_DDL = (
    "id bigint, created_at timestamp, updated_at timestamp, start_date date, end_date date, "
    "resource_group string, amount decimal(28,10), source_system string, tags string, "
    "region string, snapshot_ts timestamp"
)

CLEAN_DDL = (
    "id bigint, created_at timestamp, updated_at timestamp, start_date date, end_date date, "
    "resource_group string, amount decimal(28,10), source_system string, tags string, "
    "region string"
)

CLEAN_COLUMNS = [
    "id", "created_at", "updated_at", "start_date", "end_date", "resource_group",
    "amount", "source_system", "tags", "region",
]
SPEND_COLUMNS = [
    "start_date", "end_date", "resource_group", "amount", "source_system", "tags", "region",
]
CLEAN_KEY = ["start_date", "resource_group", "source_system", "region"]

# Column widths of the conform and clean zones, in characters.
WIDTH_LIMITS = {"resource_group": 40, "source_system": 10, "tags": 20, "region": 20}

# Placeholder that stands for a missing region inside the clean key.
DEFAULT_REGION = "region"

AMOUNT_TYPE = "decimal(28,10)"
SUM_TYPE = "decimal(38,10)"


def ddl(text: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(text)
