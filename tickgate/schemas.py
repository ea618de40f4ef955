"""Explicit schemas for the records that jobs read and write. Schema inference is never used."""

PRICES = ("open", "high", "low", "close")
TEXT_FIELDS = ("id", "symbol", "date")
BAR_FIELDS = (*TEXT_FIELDS, *PRICES)
BAR_KEY = ("symbol", "date")
AVERAGE_FIELDS = tuple(f"avg_{price}" for price in PRICES)

PRICE_COLUMNS_DDL = "open float, high float, low float, close float"
AVERAGE_COLUMNS_DDL = (
    "avg_open double, avg_high double, avg_low double, avg_close double"
)

BAR_SCHEMA = f"id string, symbol string, date string, {PRICE_COLUMNS_DDL}"
FETCHED_BAR_SCHEMA = BAR_SCHEMA.replace("float", "double")
BATCHED_BAR_SCHEMA = f"{BAR_SCHEMA}, batch_id bigint"
STORED_BAR_SCHEMA = f"{BAR_SCHEMA}, loaded_at timestamp_ntz"
LOADED_BAR_SCHEMA = f"{BATCHED_BAR_SCHEMA}, loaded_at timestamp_ntz"
ANALYTICS_SCHEMA = f"symbol string, {AVERAGE_COLUMNS_DDL}"

QUOTE_RESPONSE_SCHEMA = (
    "response_id bigint, run_id bigint, fetched_at timestamp_ntz, requested_symbol string, "
    "http_status int, payload string"
)
MESSAGE_SCHEMA = (
    "partition_id bigint, message_offset bigint, batch_id bigint, sent_at timestamp_ntz, "
    "value binary"
)
SIZED_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, batch_size bigint"
TRIGGER_SCHEMA = "batch_id bigint, triggered_at timestamp_ntz"
SYMBOL_SCHEMA = "symbol string"
LISTING_SCHEMA = (
    "symbol string, company string, venue string, sector string, industry_id bigint"
)

CHECK_OUTCOME_SCHEMA = (
    "outcome_id bigint, table_fqn string, suite_name string, check_name string, passed boolean, "
    "message string, checked_at timestamp_ntz"
)
SUITE_SCHEMA = (
    "suite_name string, display_name string, description string, table_fqn string"
)
CASE_SCHEMA = (
    "case_fqn string, table_fqn string, check_name string, display_name string, "
    "description string, entity_link string, test_definition string, "
    "parameter_values array<struct<name: string, value: string>>"
)
RESULT_SCHEMA = "case_fqn string, timestamp_ms bigint, status string, message string"
CATALOG_RESPONSE_SCHEMA = "response_id bigint, request_kind string, entity_name string, http_status int, payload string"
