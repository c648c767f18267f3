"""DuckDB SQL over the input tables for the fact tables and their loads. Load timestamps are omitted."""

from collections.abc import Sequence

from tillhouse.queries.staging_sql import dollars

# Exclusive cutoff dates: a run reads only the rows that landed before its cutoff.
MID_YEAR = "2024-07-01"
NO_CUTOFF = "infinity"


def item_facts_sql(
    items: str = "raw_items", orders: str = "raw_orders", products: str = "raw_products"
) -> str:
    """Return SQL that builds item facts from the given raw relations."""
    return f"""
    select i.id as order_item_id, i.order_id, i.sku as product_id, o.ordered_at, p.name as product_name,
           {dollars("p.price")} as product_price,
           if(p.sku is null, null, p.type is not distinct from 'food') as is_food_item,
           if(p.sku is null, null, p.type is not distinct from 'beverage') as is_drink_item,
           (select {dollars("sum(cost)", 26)} from raw_supplies s where s.sku = i.sku) as supply_cost
    from {items} i join {orders} o on o.id = i.order_id left join {products} p on p.sku = i.sku
    """


def rollup_sql(item_facts: str) -> str:
    """Return SQL that aggregates item facts by order id."""
    return f"""
    select order_id, sum(supply_cost)::decimal(26,2) as order_supply_cost,
           sum(product_price)::decimal(26,2) as order_items_subtotal, count(order_item_id) as order_item_count,
           count(*) filter (is_food_item) as food_item_count, count(*) filter (is_drink_item) as drink_item_count
    from {item_facts} group by order_id
    """


def order_facts_sql(orders: str, item_facts: str) -> str:
    """Return SQL that builds order facts by joining raw orders to their aggregated item facts."""
    return f"""
    select o.id as order_id, o.customer as customer_id, o.store_id, o.ordered_at,
           {dollars("o.subtotal")} as order_subtotal_raw, {dollars("o.tax_paid")} as tax_paid,
           {dollars("o.order_total")} as order_total,
           coalesce(r.order_supply_cost, 0)::decimal(26,2) as order_supply_cost,
           coalesce(r.order_items_subtotal, 0)::decimal(26,2) as order_items_subtotal,
           coalesce(r.order_item_count, 0) as order_item_count, coalesce(r.food_item_count, 0) as food_item_count,
           coalesce(r.drink_item_count, 0) as drink_item_count
    from {orders} o left join ({rollup_sql(item_facts)}) r on r.order_id = o.id
    """


def loads_sql(cutoffs: Sequence[str], last_products: str = "raw_products") -> str:
    """Return CTEs for successive incremental loads: `items_n` and `orders_n` are the tables after run n."""

    def new_orders_sql(table: str, cutoff: str) -> str:
        watermark = f"(select max(ordered_at) from {table})"
        return f"(from raw_orders where landed_on < date '{cutoff}' and ({watermark} is null or ordered_at > {watermark}))"

    def upsert_sql(table: str, run_no: int, key: str, batch_sql: str) -> str:
        return f"""
        {table}_batch_{run_no} as materialized (select *, 'run{run_no}' as job_id from ({batch_sql})),
        {table}_{run_no} as materialized (
            from {table}_{run_no - 1} anti join {table}_batch_{run_no} using ({key}) union all from {table}_batch_{run_no}
        )"""

    ctes = [
        f"items_0 as (from ({ITEM_FACTS}) limit 0)",
        f"orders_0 as (from ({ORDER_FACTS}) limit 0)",
    ]
    for run_no, cutoff in enumerate(cutoffs, start=1):
        products = last_products if run_no == len(cutoffs) else "raw_products"
        landed_items = f"(from raw_items where landed_on < date '{cutoff}')"
        items = item_facts_sql(
            landed_items, new_orders_sql(f"items_{run_no - 1}", cutoff), products
        )
        orders = order_facts_sql(
            new_orders_sql(f"orders_{run_no - 1}", cutoff), f"items_{run_no}"
        )
        ctes += [
            upsert_sql("items", run_no, "order_item_id", items),
            upsert_sql("orders", run_no, "order_id", orders),
        ]
    return ", ".join(ctes)


def _union_facts_sql(items: str, orders: str) -> str:
    return f"""(
    select 'fact_order_items' as table_name, job_id, date_trunc('month', ordered_at)::date as order_month,
           order_item_id as key, product_price as amount from {items}
    union all
    select 'fact_orders', job_id, date_trunc('month', ordered_at)::date, order_id, order_total from {orders}
    )"""


ITEM_FACTS = f"select *, 'run1' as job_id from ({item_facts_sql()})"

ORDER_ITEM_ROLLUP = rollup_sql(f"({ITEM_FACTS})")

ORDER_FACTS = f"select *, 'run1' as job_id from ({order_facts_sql('raw_orders', f'({ITEM_FACTS})')})"

TWO_LOADS_CTES = loads_sql([MID_YEAR, NO_CUTOFF])

INCREMENTAL_ITEM_FACTS = f"with {TWO_LOADS_CTES} from items_2"

INCREMENTAL_ORDER_FACTS = f"with {TWO_LOADS_CTES} from orders_2"

FULL_REFRESH_CHANGES = f"""
with {TWO_LOADS_CTES}
select table_name, order_month,
       count(*) filter (not is_after) as rows_before, count(*) filter (is_after) as rows_after,
       coalesce(sum(amount) filter (not is_after), 0)::decimal(26,2) as amount_before,
       coalesce(sum(amount) filter (is_after), 0)::decimal(26,2) as amount_after
from (
    select *, false as is_after from {_union_facts_sql("items_2", "orders_2")}
    union all select *, true from {_union_facts_sql(f"({ITEM_FACTS})", f"({ORDER_FACTS})")}
)
group by all
"""

FACTS_AFTER_RESTART = f"""
with {loads_sql([MID_YEAR, NO_CUTOFF, NO_CUTOFF])},
mark as (select max(ordered_at) as time from orders_1),
new_orders as (select o.* from raw_orders o, mark where time is null or ordered_at > time),
restarted_batch as (select *, 'run3' as job_id from ({order_facts_sql("new_orders", "items_3")})),
restarted as (from orders_1 anti join restarted_batch using (order_id) union all from restarted_batch)
select table_name, job_id, order_month, count(*) as row_count, count(distinct key) as distinct_ids,
       coalesce(sum(amount), 0)::decimal(26,2) as amount
from {_union_facts_sql("items_3", "restarted")}
group by all
"""

_QUARTERS = (
    "2023-10-01",
    "2024-01-01",
    "2024-04-01",
    "2024-07-01",
    "2024-10-01",
    NO_CUTOFF,
)

QUARTERLY_LOADS = f"with {loads_sql(_QUARTERS)} " + " union all ".join(
    f"""
    select {run_no} as run_no, '{name}' as table_name, (select max(ordered_at) from {table}_{run_no - 1}) as mark,
           (select count(*) from {table}_batch_{run_no}) as rows_written,
           (select count(*) from {table}_{run_no - 1} semi join {table}_batch_{run_no} using ({key})) as rows_replaced,
           (select count(*) from {table}_{run_no}) as table_rows
    """
    for run_no in range(1, len(_QUARTERS) + 1)
    for name, table, key in (
        ("fact_order_items", "items", "order_item_id"),
        ("fact_orders", "orders", "order_id"),
    )
)

UNITS_ACROSS_MENUS = f"""
with {loads_sql([MID_YEAR, NO_CUTOFF], last_products="raw_products_next")}
select product_id, product_name, product_price, job_id, count(*) as units,
       min(ordered_at) as first_ordered_at, max(ordered_at) as last_ordered_at
from items_2 group by all
"""

UPSERTED_CUSTOMERS = f"""
with batch as (from raw_customers where landed_on >= date '{MID_YEAR}')
select id as customer_id, name as customer_name, 'run1' as job_id
from raw_customers anti join batch using (id) where landed_on < date '{MID_YEAR}'
union all select id, name, 'run2' from batch
"""


def _validation_sql(
    table: str, key: str, value_columns: str, rejection_cases: str = ""
) -> str:
    return f"""
    select '{table}' as table_name, *,
           case when copy_no > 1 then 'copy' when {key} is null then 'null_key'
                when count(*) filter (copy_no = 1) over (partition by {key}) > 1 then 'repeated_key'
                {rejection_cases} else 'kept' end as outcome
    from (select *, row_number() over (partition by {key}, {value_columns}) as copy_no from {table})
    """


_ORDER_REJECTION_CASES = """
when ordered_at is null then 'null_time'
when customer is not null and customer not in (select id from raw_customers where id is not null) then 'no_parent'
when order_total - tax_paid <> subtotal then 'unbalanced'
"""
_ITEM_REJECTION_CASES = """
when order_id is null or order_id not in (select id from screened_orders where outcome = 'kept') then 'no_parent'
"""
_ORDER_VALUE_COLUMNS = "store_id, customer, ordered_at, subtotal, tax_paid, order_total"

VALIDATION_OUTCOMES = f"""
with screened_orders as ({_validation_sql("raw_orders", "id", _ORDER_VALUE_COLUMNS, _ORDER_REJECTION_CASES)}),
screened_items as ({_validation_sql("raw_items", "id", "order_id, sku", _ITEM_REJECTION_CASES)}),
screened_products as ({_validation_sql("raw_products", "sku", "name, type, price, description")})
select table_name, outcome, count(*) as row_count
from (from screened_orders union all by name from screened_items union all by name from screened_products)
group by all
union all select 'fact_orders', 'built', count(*) from screened_orders where outcome = 'kept'
union all select 'fact_order_items', 'built', count(*) from screened_items where outcome = 'kept'
"""


def _repaired_facts_sql(
    table_name: str, loaded_table: str, full_build_sql: str, amount_column: str
) -> str:
    actual, expected = (
        f"(select * exclude (job_id) from {relation})"
        for relation in (loaded_table, f"({full_build_sql})")
    )
    diff = (
        f"(({actual} except all {expected}) union all ({expected} except all {actual}))"
    )
    is_stale = (
        f"exists (from {diff} s where s.order_id is not distinct from t.order_id)"
    )
    return f"""
    select '{table_name}' as table_name, job_id, date_trunc('month', ordered_at)::date as order_month,
           count(*) as row_count, count(distinct order_id) as order_volume,
           coalesce(sum({amount_column}), 0)::decimal(26,2) as list_sales
    from (from {loaded_table} t where not {is_stale} union all select *, 'repair' from {expected} t where {is_stale})
    group by all
    """


FACTS_AFTER_REPAIR = f"""
with {TWO_LOADS_CTES}
{_repaired_facts_sql("fact_order_items", "items_2", ITEM_FACTS, "product_price")}
union all {_repaired_facts_sql("fact_orders", "orders_2", ORDER_FACTS, "order_items_subtotal")}
"""
