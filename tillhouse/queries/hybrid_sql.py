"""DuckDB SQL over the input tables for a brute-force implementation of the hybrid recommender."""

from tillhouse.queries.staging_sql import dollars

LINES = """
select i.id as line_id, i.order_id, o.ordered_at, p.name as item, p.sku, p.price, p.type
from raw_items i join raw_orders o on o.id = i.order_id join raw_products p on p.sku = i.sku
where p.name is not null
"""

_FEATURES = f"""
item, sku as product_id, {dollars("price")} as product_price,
coalesce((price - (select avg(price) from described)) / (select nullif(stddev_samp(price), 0) from described), 0)
    as price_z,
if(type = 'food', 1, 0) as is_food_item, if(type = 'beverage', 1, 0) as is_drink_item
"""

_COSINE = """
coalesce((a.price_z * b.price_z + a.is_food_item * b.is_food_item + a.is_drink_item * b.is_drink_item)
    / nullif(sqrt((a.price_z ^ 2 + a.is_food_item + a.is_drink_item)
                * (b.price_z ^ 2 + b.is_food_item + b.is_drink_item)), 0), 0)
"""


def _signals_sql(lines: str = LINES, requests: str = "from rec_requests") -> str:
    return f"""
    with recursive lines as materialized ({lines}), requests as materialized ({requests}),
    entries as materialized (select distinct order_id, item from lines),
    basket_count as (select count(distinct order_id) as n from entries),
    popularity as (
        select item, count(*) as line_count,
               coalesce((count(*) - min(count(*)) over ())
                   / nullif(max(count(*)) over () - min(count(*)) over (), 0), 0) as popularity
        from lines group by item
    ),
    item_orders as (select item, count(*) as n from entries group by item),
    cf as (
        select a.item, b.item as other_item, count(*) as shared_orders, count(*) / sqrt(x.n * y.n) as similarity
        from entries a join entries b on a.order_id = b.order_id and a.item <> b.item
        join item_orders x on x.item = a.item join item_orders y on y.item = b.item
        group by a.item, b.item, x.n, y.n
    ),
    described as (from lines qualify row_number() over (partition by item order by sku, price, type) = 1),
    features as (select {_FEATURES} from described),
    content as (
        select a.item, b.item as other_item, {_COSINE} as similarity
        from features a join features b on a.item <> b.item
    ),
    held (itemset, order_id) as (
        select [item], order_id from entries qualify count(*) over (partition by item) * 200 >= (from basket_count)
        union all
        select list_append(h.itemset, e.item), order_id
        from held h join entries e using (order_id) where e.item > h.itemset[-1]
        qualify count(*) over (partition by h.itemset, e.item) * 200 >= (from basket_count)
    ),
    itemsets as materialized (select itemset, count(*) as order_count from held group by itemset),
    rules as materialized (
        select a.itemset as antecedent, c.itemset as consequent, x.order_count,
               x.order_count / a.order_count as confidence,
               x.order_count * (from basket_count) / (a.order_count * c.order_count) as lift
        from itemsets x join itemsets a on list_has_all(x.itemset, a.itemset)
        join itemsets c on c.itemset = [i for i in x.itemset if not list_contains(a.itemset, i)]
        where x.order_count * (from basket_count) >= a.order_count * c.order_count
    ),
    rule_scores as (
        select request_id, item, count(*) as rule_count, sum(confidence) as rule_score
        from (
            select request_id, basket, confidence, unnest(consequent) as item
            from requests join rules on list_has_all(basket, antecedent)
        )
        where not list_contains(basket, item) group by all
    ),
    signals as (
        select r.request_id, p.item, coalesce(cf.similarity, 0) as cf, coalesce(content.similarity, 0) as content,
               coalesce(s.rule_score, 0) as rules, p.popularity
        from requests r
        join popularity p on p.item is distinct from r.viewed_item and list_contains(r.basket, p.item) is not true
        left join cf on cf.item = r.viewed_item and cf.other_item = p.item
        left join content on content.item = r.viewed_item and content.other_item = p.item
        left join rule_scores s on s.request_id = r.request_id and s.item = p.item
    )
    """


def _top_five_sql(score_expr: str) -> str:
    return f"""
    select request_id, row_number() over (partition by request_id order by round(score, 9) desc, item)::int as rank,
           item, score
    from (select *, {score_expr} as score from signals) qualify rank <= 5
    """


_SCORES = {
    "default": "0.4 * cf + 0.3 * content + 0.2 * rules + 0.1 * popularity",
    "tuned": "0.4 * cf + 0.2 * content + 0.3 * rules + 0.1 * popularity",
    "popularity": "popularity",
}

ITEM_POPULARITY = f"{_signals_sql()} select * from popularity"

ORDER_BASKETS = f"""
{_signals_sql()} select order_id, list(item order by item) as basket, count(*)::int as basket_size from entries group by all
"""

CO_PURCHASE_SIMILARITY = f"{_signals_sql()} select * from cf"

FREQUENT_ITEMSETS = f"{_signals_sql()} select *, order_count / (from basket_count) as support from itemsets"

ASSOCIATION_RULES = f"""
{_signals_sql()}
select *, coalesce((lift - min(lift) over ()) / nullif(max(lift) over () - min(lift) over (), 0), 0) as lift_norm
from rules
"""

RULE_SCORES = f"{_signals_sql()} select * from rule_scores"

CONTENT_FEATURES = f"{_signals_sql()} select * from features"

CONTENT_SIMILARITY = f"{_signals_sql()} select * from content"

_UNSOLD_CTES = """
unsold as (
    select name as item, * from raw_products_next where name not in (select item from features)
    qualify row_number() over (partition by name order by sku, price, type) = 1
)
"""

NEW_ITEM_NEIGHBORS = f"""
{_signals_sql()}, {_UNSOLD_CTES}
select new_item, row_number() over (partition by new_item order by round(similarity, 9) desc, item)::int as rank,
       item, similarity
from (select a.item as new_item, b.item, {_COSINE} as similarity from (select {_FEATURES} from unsold) a, features b)
qualify rank <= 5
"""

HYBRID_SCORES = f"{_signals_sql()} select *, {_SCORES['default']} as score from signals"

TUNED_RECOMMENDATIONS = f"{_signals_sql()} {_top_five_sql(_SCORES['tuned'])}"

DEFAULT_RECOMMENDATIONS = f"{_signals_sql()} {_top_five_sql(_SCORES['default'])}"

RECOMMENDATIONS_WITH_NEW_ITEMS = f"""
{_signals_sql()}, {_UNSOLD_CTES},
catalog as (select *, false as is_new from features union all select {_FEATURES}, true from unsold),
offers as (
    select r.request_id, b.item, b.is_new,
           0.4 * coalesce(cf.similarity, 0) + 0.3 * {_COSINE} + 0.2 * coalesce(s.rule_score, 0)
               + 0.1 * coalesce(p.popularity, 0) as score
    from requests r
    join catalog b on b.item is distinct from r.viewed_item and list_contains(r.basket, b.item) is not true
    left join catalog a on a.item = r.viewed_item
    left join popularity p on p.item = b.item
    left join cf on cf.item = r.viewed_item and cf.other_item = b.item
    left join rule_scores s on s.request_id = r.request_id and s.item = b.item
),
placed as (select *, row_number() over (partition by request_id order by round(score, 9) desc, item) as n from offers)
select request_id, least(n, 6)::int as rank, item, is_new, score from placed
qualify n <= 5 or (n = min(n) filter (is_new) over (partition by request_id) and round(score, 9) > 0)
"""

CUSTOMER_RECOMMENDATIONS = f"""
{_signals_sql()},
histories as (select distinct customer as customer_id, item from entries join raw_orders on id = order_id),
totals as (
    select customer_id, other_item as item, sum(similarity) as score from histories join cf using (item) group by 1, 2
)
select customer_id, row_number() over (partition by customer_id order by round(score, 9) desc, item)::int as rank,
       item, score
from totals anti join histories using (customer_id, item) where customer_id is not null qualify rank <= 5
"""

_HOLDOUT_CASES = f"""
select *, [i for i in items if i <> hidden_item] as basket, list_min(basket) as viewed_item
from (
    select order_id as request_id, list(distinct item) as items, first(item order by line_id, item) as hidden_item
    from ({LINES}) where ordered_at >= timestamp '2024-10-01' group by order_id
)
where len(items) > 1
"""

WEIGHTING_ACCURACY = _signals_sql(
    f"{LINES} and ordered_at < timestamp '2024-10-01'", _HOLDOUT_CASES
) + " union all ".join(
    f"""
    select '{name}' as weighting, count(*) as cases, count(rank) as hits, avg((rank is not null)::int) as hit_rate,
           avg(coalesce(1 / rank, 0)) as mean_reciprocal_rank
    from requests r left join ({_top_five_sql(score_expr)}) t on t.request_id = r.request_id and t.item = r.hidden_item
    """ for name, score_expr in _SCORES.items()
)
