"""Declared schemas. All columns are nullable: constraints are validated after loading, not enforced."""

from pyspark.sql.types import StructType

# Source schema of each raw table. Amounts are in cents and timestamps are in point-of-sale local time.
RAW_SCHEMAS = {
    "raw_customers": "id string, name string",
    "raw_orders": (
        "id string, store_id string, customer string, ordered_at timestamp_ntz, "
        "subtotal bigint, tax_paid bigint, order_total bigint"
    ),
    "raw_items": "id string, order_id string, sku string",
    "raw_products": "sku string, name string, type string, price bigint, description string",
    "raw_stores": "id string, name string, opened_at timestamp_ntz, tax_rate decimal(6,4)",
    "raw_supplies": "id string, name string, cost bigint, perishable boolean, sku string",
}
RAW_TABLES = tuple(RAW_SCHEMAS)

# Daily incremental feeds, which record each row's landing date. The other tables are full snapshots.
FEEDS = ("raw_customers", "raw_orders", "raw_items")

RUN_LOG = (
    "job_run_id string, run_started_at timestamp_ntz, run_completed_at timestamp_ntz, job_name string, "
    "job_type string, status string, error_message string, adapter_response string, rows_affected bigint, "
    "target_rows bigint, run_duration_seconds decimal(18,6), invocation_id string, target_name string, "
    "destination_table string, materialization_type string, is_full_refresh boolean, source_file_path string"
)
RUN = "invocation_id string, run_started_at timestamp_ntz, target_name string, is_full_refresh boolean"
STEP_RESULT = (
    "job_name string, resource_type string, status string, message string, rows_affected bigint, "
    "materialization string, relation_name string, execution_time decimal(18,6), source_file_path string"
)
CSV_LINES = "file_name string, table_name string, line_no bigint, line string"
CSV_REPORT = (
    "file_name string, table_name string, records bigint, bad_lines bigint, first_bad_line bigint, "
    "status string, rows_loaded bigint"
)
REQUESTS = "request_id bigint, viewed_item string, basket array<string>, requested_at timestamp_ntz"

INPUT_SCHEMAS = {
    **RAW_SCHEMAS,
    **{name: f"{RAW_SCHEMAS[name]}, landed_on date" for name in FEEDS},
    "raw_products_next": RAW_SCHEMAS["raw_products"],
    "csv_lines": CSV_LINES,
    "job_run_log": RUN_LOG,
    "run_results": f"{RUN}, results array<struct<{STEP_RESULT}>>",
    "external_job_reports": (
        "job_name string, status string, invocation_id string, error_message string, "
        "run_duration decimal(18,6), reported_at timestamp_ntz"
    ),
    "rec_requests": REQUESTS,
    "embeddings": "vec_id bigint, embedding array<float>",
}

AUDIT = "data_loaded_at timestamp, job_id string"
CUSTOMERS = f"customer_id string, customer_name string, landed_on date, {AUDIT}"
ITEM_FACTS = (
    "order_item_id string, order_id string, product_id string, ordered_at timestamp_ntz, "
    "product_name string, product_price decimal(16,2), is_food_item boolean, is_drink_item boolean, "
    "supply_cost decimal(26,2)"
)
ORDER_FACTS = (
    "order_id string, customer_id string, store_id string, ordered_at timestamp_ntz, "
    "order_subtotal_raw decimal(16,2), tax_paid decimal(16,2), order_total decimal(16,2), "
    "order_supply_cost decimal(26,2), order_items_subtotal decimal(26,2), order_item_count bigint, "
    "food_item_count bigint, drink_item_count bigint"
)


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema, in order."""
    return StructType.fromDDL(schema).names
