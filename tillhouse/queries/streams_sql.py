"""Batch DuckDB SQL that computes the streaming jobs' final results from the input tables."""

from tillhouse.queries.staging_sql import dollars

LATEST_ORDERS = f"""
select id as order_id, customer as customer_id, store_id, ordered_at, {dollars("subtotal")} as subtotal,
       {dollars("tax_paid")} as tax_paid, {dollars("order_total")} as order_total, landed_on
from raw_orders o where id is not null
qualify row_number() over (
    partition by id
    order by landed_on desc, ordered_at desc, o.order_total desc, o.subtotal desc, o.tax_paid desc,
             store_id desc, customer desc
) = 1
"""

STORE_DAILY_REVENUE = f"""
select store_id, ordered_at::date as order_date, {dollars("sum(order_total)", 26)} as revenue,
       count(distinct id) as order_volume
from (select distinct * exclude (landed_on) from raw_orders where landed_on - ordered_at::date <= 7)
group by all
"""

DAILY_ORDER_VIOLATIONS = """
with first_days as (select min(landed_on) as first_day from raw_orders where id is not null group by id)
select landed_on, count(*) as row_count, count(*) - count(id) as null_ids,
       count(*) - count(ordered_at) as null_times,
       count(customer) filter (customer not in (select id from raw_customers where id is not null))
           as unknown_customers,
       count(*) filter (order_total - tax_paid <> subtotal) as unbalanced,
       count(id) - (select count(*) from first_days where first_day = o.landed_on) as repeated_ids
from raw_orders o group by landed_on
"""

ITEM_FACTS_WITHIN_JOIN_WINDOW = f"""
select i.id as order_item_id, i.order_id, i.sku as product_id, o.ordered_at, p.name as product_name,
       {dollars("p.price")} as product_price,
       if(p.sku is null, null, p.type is not distinct from 'food') as is_food_item,
       if(p.sku is null, null, p.type is not distinct from 'beverage') as is_drink_item,
       (select {dollars("sum(cost)", 26)} from raw_supplies s where s.sku = i.sku) as supply_cost
from raw_items i join raw_orders o on o.id = i.order_id and abs(o.landed_on - i.landed_on) <= 30
left join raw_products p on p.sku = i.sku
"""

CO_PURCHASE_COUNTS = """
with entries as (select distinct order_id, name from raw_items join raw_products using (sku))
select a.name as item, b.name as other_item, count(*) as shared_orders
from entries a join entries b on a.order_id = b.order_id and a.name <= b.name
group by all
"""

JOB_HEALTH_WINDOWS = """
select run_started_at::date - days_back::int as window_start, job_name, count(*) as total_runs,
       count(*) filter (status in ('success', 'pass')) as successful_runs,
       count(*) filter (status in ('fail', 'error', 'failure')) as failed_runs,
       max(run_duration_seconds) as max_seconds
from job_run_log, range(7) as windows (days_back)
where job_run_id is not null and run_started_at is not null
group by all
"""
