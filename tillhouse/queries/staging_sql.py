"""DuckDB SQL that builds the staging views and finds data quality violations from the input tables."""


def dollars(cents: str, precision: int = 16) -> str:
    """Return a SQL expression that converts cents to exact decimal dollars."""
    return f"(({cents})::decimal(30,0) * 0.01)::decimal({precision},2)"


STAGED_CUSTOMERS = "select id as customer_id, name as customer_name from raw_customers"

STAGED_ORDERS = f"""
select id as order_id, store_id, customer as customer_id, ordered_at,
       subtotal as subtotal_cents, tax_paid as tax_paid_cents, order_total as order_total_cents,
       {dollars("subtotal")} as subtotal, {dollars("tax_paid")} as tax_paid,
       {dollars("order_total")} as order_total
from raw_orders
"""

STAGED_ITEMS = "select id as order_item_id, order_id, sku as product_id from raw_items"

STAGED_PRODUCTS = f"""
select sku as product_id, name as product_name, type as product_type, description as product_description,
       {dollars("price")} as product_price,
       type is not distinct from 'food' as is_food_item, type is not distinct from 'beverage' as is_drink_item
from raw_products
"""

STAGED_STORES = """
select id as store_id, name as store_location, tax_rate as location_tax_rate,
       opened_at::date::timestamp as store_opened_date
from raw_stores
"""

STAGED_SUPPLIES = f"""
select md5(concat(id, '-', sku)) as supply_uuid, id as supply_id, sku as product_id, name as supply_name,
       {dollars("cost")} as supply_cost, perishable as is_perishable_supply
from raw_supplies
"""

# Maps each view name to its SQL and primary key.
VIEWS = {
    "stg_customer": (STAGED_CUSTOMERS, "customer_id"),
    "stg_orders": (STAGED_ORDERS, "order_id"),
    "stg_order_items": (STAGED_ITEMS, "order_item_id"),
    "stg_products": (STAGED_PRODUCTS, "product_id"),
    "stg_stores": (STAGED_STORES, "store_id"),
    "stg_supplies": (STAGED_SUPPLIES, "supply_uuid"),
}

DUPLICATE_KEYS = " union all ".join(f"""
    select '{name}' as table_name, '{key}' as column_name, {key} as key_value, count(*) as occurrences
    from ({view_sql}) where {key} is not null group by {key} having count(*) > 1
    """ for name, (view_sql, key) in VIEWS.items())

MISSING_VALUES = """
select 'stg_orders' as table_name, 'order_id' as column_name, id as order_id, customer as customer_id,
       ordered_at, order_total as order_total_cents, null::text as order_item_id, null::text as product_id
from raw_orders where id is null
union all
select 'stg_orders', 'ordered_at', id, customer, ordered_at, order_total, null, null
from raw_orders where ordered_at is null
union all
select 'stg_order_items', 'order_item_id', order_id, null, null, null, id, sku from raw_items where id is null
union all
select 'stg_order_items', 'order_id', order_id, null, null, null, id, sku from raw_items where order_id is null
"""

ORPHANS = """
select 'stg_orders' as table_name, 'customer_id' as column_name, id as row_id, customer as missing_key
from raw_orders o where customer is not null and not exists (from raw_customers c where c.id = o.customer)
union all
select 'stg_order_items', 'order_id', id, order_id
from raw_items i where order_id is not null and not exists (from raw_orders o where o.id = i.order_id)
"""

UNBALANCED_ORDERS = f"""
select order_id, store_id, customer_id, ordered_at, subtotal, tax_paid, order_total
from ({STAGED_ORDERS}) where order_total_cents - tax_paid_cents <> subtotal_cents
"""

NON_TEXT_COLUMNS = """
select table_name, column_name, replace(lower(data_type), 'timestamp', 'timestamp_ntz') as data_type
from information_schema.columns
where table_name in ('raw_customers', 'raw_orders', 'raw_items', 'raw_products', 'raw_stores', 'raw_supplies')
  and data_type <> 'VARCHAR'
"""
