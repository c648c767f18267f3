"""DuckDB SQL over the input tables for id encoding and exact nearest-neighbor search."""

from tillhouse.queries.hybrid_sql import LINES

ENCODED_IDS = f"""
select kind, original, row_number() over (partition by kind order by original) - 1 as idx
from (select 'order' as kind, order_id as original from ({LINES}) union select 'item', item from ({LINES}))
"""

EXACT_NEIGHBORS = """
with usable as (
    select vec_id, embedding::double[] as v from embeddings
    where len(embedding) = 64 and len([x for x in embedding if isfinite(x)]) = 64
),
pairs as (
    select a.vec_id, b.vec_id as neighbor_id,
           coalesce(list_dot_product(a.v, b.v)
               / nullif(sqrt(list_dot_product(a.v, a.v) * list_dot_product(b.v, b.v)), 0), 0) as similarity
    from usable a join usable b on a.vec_id <> b.vec_id
)
select vec_id, row_number() over (partition by vec_id order by round(similarity, 9) desc, neighbor_id)::int as rank,
       neighbor_id, similarity
from pairs qualify rank <= 5
"""
