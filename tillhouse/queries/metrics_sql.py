"""DuckDB SQL over the input tables for the metrics and sales reports."""

from tillhouse.queries.facts_sql import ITEM_FACTS, ORDER_FACTS
from tillhouse.queries.staging_sql import STAGED_ORDERS

_METRICS = """
sum(order_total)::decimal(26,2) as revenue, count(distinct order_id) as order_volume,
sum(order_supply_cost)::decimal(26,2) as total_supply_cost,
(sum(order_total) - sum(order_supply_cost))::decimal(26,2) as profit_margin
"""
_DAY_TOTALS = """
ordered_at::date as date_day, sum(order_total)::decimal(26,2) as total_revenue,
count(distinct order_id) as total_orders
"""


def _days(start_date: str, end_date: str) -> str:
    return f"(select unnest(generate_series(date '{start_date}', date '{end_date}', interval 1 day))::date as date_day)"


DAILY_REVENUE = f"""
select ordered_at::date as order_date, sum(order_total)::decimal(26,2) as revenue,
       count(distinct order_id) as order_volume
from ({STAGED_ORDERS}) group by all
"""

DAYS_ON_CALENDAR = f"""
from {_days("2024-09-01", "2024-09-05")}
left join (select {_DAY_TOTALS} from ({STAGED_ORDERS}) group by all) using (date_day)
order by date_day
"""

STORE_DAYS_ON_CALENDAR = f"""
from (from (select distinct id as store_id from raw_stores where id is not null), {_days("2020-01-01", "2027-12-31")})
left join (select store_id, {_DAY_TOTALS} from ({STAGED_ORDERS}) group by all) using (store_id, date_day)
"""

METRICS_BY_GRAIN = f"""
select grain, date_trunc(grain, ordered_at)::date as period_start, {_METRICS}
from ({ORDER_FACTS}), (select unnest(['day', 'week', 'month', 'quarter', 'year']) as grain)
group by all
"""

METRICS_BY_STORE_MONTH = f"""
select store_id, date_trunc('month', ordered_at)::date as order_month, {_METRICS} from ({ORDER_FACTS}) group by all
"""

METRICS_BY_CUSTOMER = (
    f"select customer_id, {_METRICS} from ({ORDER_FACTS}) group by all"
)

FILTERED_METRICS = f"""
select request, if(request = 'refunds', f.order_id, null) as order_id,
       if(request in ('food', 'recent'), f.customer_id, null) as customer_id,
       if(request in ('large', 'recent'), f.store_id, null) as store_id,
       date_trunc(grain, ordered_at)::date as period_start, {_METRICS}
from ({ORDER_FACTS}) f,
     (values ('large', 'week'), ('food', 'quarter'), ('refunds', 'day'), ('drinks', 'month'), ('recent', null))
         requests (request, grain)
where case request when 'large' then order_total >= 20 when 'food' then food_item_count > 0
    when 'refunds' then order_total < 0 when 'drinks' then drink_item_count > food_item_count
    else ordered_at >= timestamp '2024-10-01' end
group by 1, 2, 3, 4, 5
"""

LOSS_MAKING_ORDERS = f"select order_id, {_METRICS} from ({ORDER_FACTS}) group by order_id having profit_margin < 0"

EXACT_VOLUMES = """
select ['store_month', 'store', 'month', 'all'][grouping(store_id, order_month) + 1] as level,
       store_id, order_month, count(*) as row_count, count(distinct id) as order_volume,
       count(distinct customer) as customer_count
from (select *, date_trunc('month', ordered_at)::date as order_month from raw_orders)
group by cube (store_id, order_month)
"""

SUBTOTAL_DIFFERENCES = f"""
select order_id, store_id, ordered_at, order_item_count, order_subtotal_raw, order_items_subtotal,
       (order_subtotal_raw - order_items_subtotal)::decimal(26,2) as difference
from ({ORDER_FACTS}) where order_subtotal_raw <> order_items_subtotal
"""

MONTHLY_PRODUCT_MARGINS = f"""
with totals as (
    select date_trunc('month', ordered_at)::date as order_month, product_id, count(*) as units,
           count(distinct order_id) as order_volume, coalesce(sum(product_price), 0)::decimal(26,2) as list_sales,
           coalesce(sum(supply_cost), 0)::decimal(26,2) as total_supply_cost
    from ({ITEM_FACTS}) where product_id is not null and ordered_at is not null group by all
)
select *, (list_sales - total_supply_cost)::decimal(26,2) as profit_margin,
       rank() over (partition by order_month order by list_sales - total_supply_cost desc)::int as rank
from totals
"""
