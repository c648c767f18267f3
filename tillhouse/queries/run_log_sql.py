"""DuckDB SQL that builds run log entries and reports from the input tables."""

from tillhouse.operators.staging import VIEW_SOURCES
from tillhouse.queries.facts_sql import NO_CUTOFF, ITEM_FACTS, MID_YEAR, TWO_LOADS_CTES
from tillhouse.sources.schemas import FEEDS

_LOGGED = "(from job_run_log where job_run_id is not null)"

_HISTORY_COLUMNS = """
job_run_id, timezone('Australia/Sydney', timezone('UTC', run_started_at)) as run_started_at_local,
job_name, job_type, status, rows_affected as incremental_output, target_rows as total_output,
coalesce(
    if(job_type = 'seed', 'FULL LOAD (SEED)', null),
    if(is_full_refresh, 'FULL REFRESH', null),
    map {'incremental': 'INCREMENTAL LOAD', 'table': 'FULL LOAD (TABLE)', 'view': 'VIEW (VIRTUAL)'}
        [materialization_type],
    upper(materialization_type)
) as load_strategy,
destination_table, adapter_response, error_message, run_duration_seconds as duration, invocation_id
"""

_RELATIONS = {
    **{source: source for source in VIEW_SOURCES.values()},
    **VIEW_SOURCES,
    "fact_order_items": f"({ITEM_FACTS})",
    "fact_orders": "raw_orders",
    "time_spine": "range(2922)",
}
_ROW_COUNTS = " union all ".join(
    f"select '{name}' as table_name, count(*) as row_count from {source}"
    for name, source in _RELATIONS.items()
)

_STEPS = """
select *, if(status = 'success' and resource_type in ('model', 'seed'), split(destination, '.')[-1], null)
              as table_name
from (
    select * exclude (step), step.*,
           if(step.relation_name <> '', replace(step.relation_name, '"', ''), step.job_name) as destination
    from (select *, unnest(results) as step, generate_subscripts(results, 1) as step_no from run_results)
)
"""

# Omits run_completed_at, which is set when the entry is logged.
STEP_ENTRIES = f"""
select concat(invocation_id, '_', job_name, '_', step_no) as job_run_id, run_started_at, job_name,
       resource_type as job_type, status,
       if(status in ('error', 'fail', 'warn'), coalesce(message, ''), null) as error_message,
       if(status in ('error', 'fail', 'warn'), null, coalesce(message, '')) as adapter_response,
       rows_affected, row_count as target_rows, execution_time as run_duration_seconds, invocation_id,
       target_name, destination as destination_table,
       if(materialization <> '', materialization, resource_type) as materialization_type,
       is_full_refresh, source_file_path
from ({_STEPS}) left join ({_ROW_COUNTS}) using (table_name)
"""


def _row_counts_after_run_sql(run: int, cutoff: str) -> str:
    landed = {
        name: f"{src} where landed_on < date '{cutoff}'"
        for name, src in _RELATIONS.items()
        if src in FEEDS
    }
    relations = (
        _RELATIONS
        | landed
        | {"fact_order_items": f"items_{run}", "fact_orders": f"orders_{run}"}
    )
    return " union all ".join(
        f"select 'run{run}', '{name}', count(*) from {src}"
        for name, src in relations.items()
    )


STEPS_WITH_STORED_COUNTS = f"""
with {TWO_LOADS_CTES},
counts (logged_after, table_name, target_rows) as ({_row_counts_after_run_sql(1, MID_YEAR)} union all {_row_counts_after_run_sql(2, NO_CUTOFF)})
select invocation_id, concat(invocation_id, '_', job_name, '_', step_no) as job_run_id, logged_after,
       resource_type as job_type, status, destination as destination_table, rows_affected, target_rows
from (select *, if(run_started_at < date '{MID_YEAR}', 'run1', 'run2') as logged_after from ({_STEPS}))
left join counts using (logged_after, table_name)
"""

# Includes only reports that supply an invocation ID; the others are assigned a random one.
IDENTIFIED_EXTERNAL_ENTRIES = """
select concat(invocation_id, '_', job_name, '_', strftime(reported_at, '%Y%m%d%H%M%S')) as job_run_id,
       reported_at as run_started_at, reported_at as run_completed_at, job_name, 'external' as job_type, status,
       error_message, run_duration as run_duration_seconds, invocation_id, 'dev' as target_name
from external_job_reports where invocation_id is not null
"""

RELATION_ROW_COUNTS = f"""
select table_name, row_count, count(step_no) as successful_steps
from ({_ROW_COUNTS}) left join ({_STEPS}) using (table_name) group by all
"""

WHOLE_LOG = "select * from job_run_log"

PRUNED_LOG = "select * from job_run_log where run_started_at is null or run_started_at >= timestamp '2024-10-03'"

RUN_HISTORY = (
    f"select {_HISTORY_COLUMNS} from {_LOGGED} order by run_started_at desc nulls first"
)

RECENT_RUNS = f"""
select row_number() over (order by run_started_at desc nulls first, job_run_id, status, job_name)::int as rank,
       {_HISTORY_COLUMNS}
from {_LOGGED} qualify rank <= 10
"""

CUSTOMER_LOAD_METRICS = f"""
select job_name, run_started_at_local, load_strategy, incremental_output, total_output
from ({RUN_HISTORY}) where job_name = 'stg_customer' order by run_started_at_local desc nulls first
"""

STATUS_FLAGS = f"""
select job_run_id, job_name, status, run_started_at::date as run_date,
       if(status in ('success', 'pass'), 1, 0) as is_success,
       if(status in ('fail', 'error', 'failure'), 1, 0) as is_failure
from {_LOGGED}
"""

FAILED_RUNS = f"""
select job_name, error_message, run_started_at from {_LOGGED}
where status in ('fail', 'error') order by run_started_at desc nulls first
"""

JOB_PERFORMANCE = f"""
with jobs as (
    select job_name, count(*) as total_runs, count(*) filter (status in ('success', 'pass')) as successful_runs,
           (sum(run_duration_seconds) * 1000000)::hugeint as micros, nullif(count(run_duration_seconds), 0) as timed
    from {_LOGGED} group by all
)
select job_name, total_runs, successful_runs,
       ((sign(micros) * ((abs(micros) + 5000 * timed) // (10000 * timed)))::decimal(30,0) * 0.01)::decimal(18,2)
           as avg_sec
from jobs order by total_runs desc
"""
