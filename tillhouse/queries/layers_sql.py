"""DuckDB SQL over the input tables for the build and check steps reported by each warehouse layer."""

from tillhouse.operators.staging import VIEW_SOURCES
from tillhouse.queries.facts_sql import (
    NO_CUTOFF,
    ITEM_FACTS,
    MID_YEAR,
    ORDER_FACTS,
    TWO_LOADS_CTES,
)
from tillhouse.queries.staging_sql import VIEWS
from tillhouse.sources.schemas import FEEDS


def _step_sql(layer: str, table: str, step: str, column: str, relation: str) -> str:
    return f"""
    select '{layer}' as layer, '{table}' as table_name, '{step}' as step, '{column}' as column_name,
           count(*) as row_count
    from {relation}
    """


def _not_null_check_sql(layer: str, table: str, relation: str, column: str) -> str:
    return _step_sql(
        layer, table, "not_null", column, f"{relation} where {column} is null"
    )


def _keyed_table_steps_sql(
    layer: str, table: str, relation: str, key: str
) -> list[str]:
    duplicate_keys = f"(select {key} from {relation} where {key} is not null group by all having count(*) > 1)"
    return [
        _step_sql(layer, table, "build", "", relation),
        _step_sql(layer, table, "unique", key, duplicate_keys),
        _not_null_check_sql(layer, table, relation, key),
    ]


def _relationship_check_sql(
    layer: str, table: str, relation: str, foreign_key: str, parent_relation: str
) -> str:
    orphans = f"{relation} anti join {parent_relation} using ({foreign_key}) where {foreign_key} is not null"
    return _step_sql(layer, table, "relationships", foreign_key, orphans)


def _raw_table_sql(name: str, cutoff: str) -> str:
    return f"(from {name} where landed_on < date '{cutoff}')" if name in FEEDS else name


def _staging_view_sql(name: str, cutoff: str) -> str:
    source = VIEW_SOURCES[name]
    return f"({VIEWS[name][0].replace(source, _raw_table_sql(source, cutoff))})"


def _seed_and_staging_steps_sql(cutoff: str) -> str:
    views = {name: _staging_view_sql(name, cutoff) for name in VIEWS}
    not_null_columns = (
        ("stg_orders", "ordered_at"),
        ("stg_order_items", "order_id"),
        ("stg_stores", "location_tax_rate"),
        ("stg_stores", "store_opened_date"),
    )
    string_columns = (
        ("stg_customer", "customer_name"),
        ("stg_products", "product_name"),
        ("stg_stores", "store_location"),
    )
    unbalanced_orders = (
        f"{views['stg_orders']} where order_total - tax_paid <> subtotal"
    )
    steps = [
        *(
            _step_sql("seed", name, "build", "", _raw_table_sql(name, cutoff))
            for name in VIEW_SOURCES.values()
        ),
        *(
            step
            for name, (_, key) in VIEWS.items()
            for step in _keyed_table_steps_sql("staging", name, views[name], key)
        ),
        *(
            _not_null_check_sql("staging", name, views[name], column)
            for name, column in not_null_columns
        ),
        *(
            _step_sql(
                "staging",
                name,
                "textual",
                column,
                f"{views[name]} where typeof({column}) <> 'VARCHAR'",
            )
            for name, column in string_columns
        ),
        _relationship_check_sql(
            "staging",
            "stg_orders",
            views["stg_orders"],
            "customer_id",
            views["stg_customer"],
        ),
        _relationship_check_sql(
            "staging",
            "stg_order_items",
            views["stg_order_items"],
            "order_id",
            views["stg_orders"],
        ),
        _step_sql(
            "staging", "stg_orders", "expression", "order_total", unbalanced_orders
        ),
    ]
    return " union all ".join(steps)


def _mart_steps_sql(items: str, orders: str, cutoff: str) -> str:
    time_spine = "generate_series(date '2020-01-01', date '2027-12-31', interval 1 day)"
    steps = [
        *_keyed_table_steps_sql("marts", "fact_order_items", items, "order_item_id"),
        *_keyed_table_steps_sql("marts", "fact_orders", orders, "order_id"),
        _relationship_check_sql("marts", "fact_order_items", items, "order_id", orders),
        _relationship_check_sql(
            "marts",
            "fact_orders",
            orders,
            "customer_id",
            _staging_view_sql("stg_customer", cutoff),
        ),
        _step_sql("marts", "time_spine", "build", "", time_spine),
    ]
    return " union all ".join(steps)


def _status_sql(failure_status: str) -> str:
    return f"case when step = 'build' then 'success' when row_count = 0 then 'pass' else '{failure_status}' end as status"


def _control_steps_sql(run_log: str) -> str:
    steps = [
        *_keyed_table_steps_sql("control", "job_run_log", run_log, "job_run_id"),
        _not_null_check_sql("control", "job_run_log", run_log, "run_started_at"),
        _step_sql(
            "control",
            "job_run_history",
            "build",
            "",
            f"{run_log} where job_run_id is not null",
        ),
    ]
    return " union all ".join(steps)


_FULL_FACTS_CTES = f"item_facts as ({ITEM_FACTS}), order_facts as ({ORDER_FACTS})"

CONTROL_CHECK_RESULTS = f"""
select step as check_kind, column_name, row_count as failures, {_status_sql("fail")},
       (select count(*) from job_run_log) as log_rows, (select count(job_run_id) from job_run_log) as history_rows
from ({_control_steps_sql("job_run_log")}) where step <> 'build'
"""

STAGING_CHECK_RESULTS = f"""
select table_name, step as check_kind, column_name, row_count as failures, {_status_sql("fail")}
from ({_seed_and_staging_steps_sql(NO_CUTOFF)}) where step <> 'build'
"""

MART_CHECK_RESULTS = f"""
with {_FULL_FACTS_CTES}, steps as ({_mart_steps_sql("item_facts", "order_facts", NO_CUTOFF)})
select table_name, step as check_kind, column_name, row_count as failures, {_status_sql("fail")},
       (select row_count from steps b where b.table_name = steps.table_name and b.step = 'build') as table_rows
from steps where step <> 'build'
"""

REFRESH_STEPS = f"""
with {_FULL_FACTS_CTES}, early as ({_control_steps_sql("(from job_run_log limit 0)")} union all {_seed_and_staging_steps_sql(NO_CUTOFF)})
select layer, table_name, step, column_name, {_status_sql("fail")}, row_count
from (
    from early
    union all
    from ({_mart_steps_sql("item_facts", "order_facts", NO_CUTOFF)})
    where not exists (from early where step <> 'build' and row_count > 0)
)
"""

WARN_ONLY_REFRESH_STEPS = f"""
with {TWO_LOADS_CTES}
select invocation_id, layer, table_name, step, column_name, {_status_sql("warn")}, row_count
from (
    select 'run1' as invocation_id, *
    from ({_seed_and_staging_steps_sql(MID_YEAR)} union all {_mart_steps_sql("items_1", "orders_1", MID_YEAR)})
    union all
    select 'run2', * from ({_seed_and_staging_steps_sql(NO_CUTOFF)} union all {_mart_steps_sql("items_2", "orders_2", NO_CUTOFF)})
)
"""
