"""DuckDB reference queries for CSV loading and profiling over the `csv_lines` table."""

_LINES_CTES = """
layouts (table_name, names, types) as (values
    ('raw_customers', ['id', 'name'], ['text', 'text']),
    ('raw_orders', ['id', 'store_id', 'customer', 'ordered_at', 'subtotal', 'tax_paid', 'order_total'],
        ['text', 'text', 'text', 'timestamp', 'integer', 'integer', 'integer']),
    ('raw_items', ['id', 'order_id', 'sku'], ['text', 'text', 'text']),
    ('raw_products', ['sku', 'name', 'type', 'price', 'description'], ['text', 'text', 'text', 'integer', 'text']),
    ('raw_stores', ['id', 'name', 'opened_at', 'tax_rate'], ['text', 'text', 'timestamp', 'rate']),
    ('raw_supplies', ['id', 'name', 'cost', 'perishable', 'sku'], ['text', 'text', 'integer', 'boolean', 'text'])
),
texts as (select *, if(ends_with(line, chr(13)), line[:-2], line) as text from csv_lines),
parsed as (
    select file_name, table_name, line_no,
           if(regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+'),
              [nullif(if(f[1] = '"', replace(f[2:-3], '""', '"'), f[:-2]), '')
               for f in regexp_extract_all(text || ',', '("([^"]|"")*"|[^",]*),')],
              null) as fields
    from texts where text <> ''
),
cells as (
    select *,
           regexp_full_match(value, '[+-]?[0-9]+') and try_cast(value as bigint) is not null as is_integer,
           regexp_full_match(value, '[+-]?[0-9]+([.][0-9]+)?') as is_decimal,
           regexp_full_match(value, '[+-]?0*[0-9]{1,2}([.][0-9]{1,4}0*)?') as is_rate,
           lower(value) in ('true', 'false') as is_boolean,
           regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]+)?')
               and value >= '0001' and try_cast(value as timestamp) is not null as is_timestamp
    from (select *, unnest(fields) as value, generate_subscripts(fields, 1) as column_no from parsed)
),
misfits as (
    select file_name, line_no, arg_min(names[column_no], column_no) as misfit
    from cells join layouts using (table_name)
    where value is not null and not case types[column_no] when 'integer' then is_integer when 'rate' then is_rate
        when 'boolean' then is_boolean when 'timestamp' then is_timestamp else true end
    group by all
),
records as (
    select *, case when len(fields) is null or len(fields) is distinct from len(names) then 'bad_shape'
                   when misfit is not null then 'bad_value' else 'loaded' end as outcome
    from parsed left join layouts using (table_name) left join misfits using (file_name, line_no)
    where line_no > 1
),
files as (select distinct file_name, table_name from csv_lines),
bad as (
    select file_name, table_name, line_no from records where outcome <> 'loaded'
    union all
    select file_name, table_name, 1 from files anti join (
        from parsed join layouts using (table_name) where line_no = 1 and fields = names
    ) using (file_name, table_name)
),
accepted as (from records anti join bad using (file_name, table_name))
"""

FILE_REPORT = f"""
with {_LINES_CTES}
select file_name, table_name, coalesce(r.n, 0) as records, coalesce(b.n, 0) as bad_lines, first_bad_line,
       if(b.n is null, 'success', 'error') as status, if(b.n is null, coalesce(r.n, 0), 0) as rows_loaded
from files
left join (select file_name, table_name, count(*) as n from records group by all) r using (file_name, table_name)
left join (
    select file_name, table_name, count(*) as n, min(line_no) as first_bad_line from bad group by all
) b using (file_name, table_name)
"""

LOADED_ORDERS = f"""
with {_LINES_CTES}
select file_name, fields[1] as id, fields[2] as store_id, fields[3] as customer,
       fields[4]::timestamp as ordered_at, fields[5]::bigint as subtotal, fields[6]::bigint as tax_paid,
       fields[7]::bigint as order_total
from accepted where table_name = 'raw_orders'
"""

LOADED_PRODUCTS = f"""
with {_LINES_CTES}
select file_name, fields[1] as sku, fields[2] as name, fields[3] as type, fields[4]::bigint as price,
       fields[5] as description
from accepted where table_name = 'raw_products'
"""

LINE_OUTCOMES = f"""
with {_LINES_CTES}
select file_name, line_no, table_name, outcome, if(outcome = 'bad_value', misfit, null) as bad_column from records
"""

INFERRED_TYPES = f"""
with {_LINES_CTES}
select h.file_name, h.column_no::int as column_no, h.value as column_name,
       case when count(c.value) = 0 then 'text'
            when bool_and(c.is_integer) filter (c.value is not null) then 'integer'
            when bool_and(c.is_decimal) then 'decimal'
            when bool_and(c.is_boolean) then 'boolean'
            when bool_and(c.is_timestamp) filter (c.value is not null) then 'timestamp'
            else 'text' end as inferred_type,
       count(c.value) as value_count, count(c.line_no) - count(c.value) as null_count
from (from cells where line_no = 1) h
left join (from cells where line_no > 1) c
    on c.file_name = h.file_name and c.column_no = h.column_no and len(c.fields) = len(h.fields)
group by h.file_name, h.column_no, h.value
"""

STORED_CELLS = f"""
with {_LINES_CTES},
headers as (
    select file_name, fields as names from parsed
    where line_no = 1 and len(list_distinct([lower(name) for name in fields])) = len(fields)
),
misshapen as (from parsed join headers using (file_name) where len(fields) is distinct from len(names)),
numbers as (
    select *, ltrim(split_part(value, '.', 1), '+-0') as whole, rtrim(split_part(value, '.', 2), '0') as fraction
    from cells join ({INFERRED_TYPES}) using (file_name, column_no)
    semi join headers using (file_name) anti join misshapen using (file_name)
    where line_no > 1
),
typed as (
    select *, if(inferred_type = 'decimal' and max(len(whole)) over same + max(len(fraction)) over same > 38,
                 'text', inferred_type) as stored_type
    from numbers window same as (partition by file_name, column_no)
)
select file_name, line_no, column_no::int as column_no, column_name, stored_type,
       case when value is null or stored_type = 'text' then value
            when stored_type = 'boolean' then lower(value)
            when stored_type = 'timestamp' then value[:19] || '.' || rpad(value[21:26], 6, '0')
            else if(value[1] = '-' and whole || fraction <> '', '-', '') || if(whole = '', '0', whole)
                || if(fraction = '', '', '.' || fraction) end as value
from typed
"""
