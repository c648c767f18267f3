"""DuckDB SQL that builds the ranker's positive samples from the input tables."""

POSITIVE_SAMPLES = """
select i.id as order_item_id, i.order_id, i.sku as product_id, p.price / 100 as product_price,
       if(p.type = 'food', 1, 0) as is_food_item, if(p.type = 'beverage', 1, 0) as is_drink_item,
       hour(o.ordered_at)::int as hour_of_day, (isodow(o.ordered_at) - 1)::int as day_of_week,
       (isodow(o.ordered_at) > 5)::int as is_weekend, 1 as target
from raw_items i join raw_orders o on o.id = i.order_id join raw_products p on p.sku = i.sku
where o.ordered_at is not null and p.price is not null
"""
