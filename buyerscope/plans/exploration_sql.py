"""DuckDB SQL equivalents of the exploration jobs."""

from collections.abc import Iterable

from buyerscope.plans.cleaning_sql import CLEANED_ORDERS
from buyerscope.plans.exploration import (
    CARDINALITY_TABLES,
    CATEGORICAL_COLUMNS,
    MEASURES,
    NUMERIC_COLUMNS,
    PREVIEW_COLUMNS,
    RANKED_COLUMNS,
    TIME_COLUMNS,
)
from buyerscope.sources.schemas import CLEAN_ORDERS, RAW_SCHEMAS, STRUCTURAL_COLUMNS

_CLEANED_CTE = f"""cleaned as materialized (
  select *, abs(total_price + total_freight_value - total_payment_value) as payment_check
  from ({CLEANED_ORDERS}))"""


def _unpivot_sql(columns: Iterable[str], sql_type: str) -> str:
    selects = (
        f"select order_id, '{name}' as column_name, {name}::{sql_type} as v from cleaned"
        for name in columns
    )
    return f"{_CLEANED_CTE}, cells as ({' union all '.join(selects)})"


def range_sql(table: str, group_by: str) -> str:
    """Build a query for the ``low`` and ``high`` bounds of ``v`` per group with non-null values."""
    return f"""
    select {group_by}, min(v) - if(min(v) = max(v), 0.5, 0) as low,
           max(v) + if(min(v) = max(v), 0.5, 0) as high
    from {table} where v is not null group by all
    """


BIN_SQL = "least(floor(50 * (v - low) / (high - low)), 49)::int"


def histogram_sql(
    table: str, ranges_query: str, group_by: str, count_alias: str
) -> str:
    """Build a query for a 50-bin histogram of ``v`` per group in ``ranges_query``."""
    return f"""
    select {group_by}, bin, low + bin * (high - low) / 50 as bin_low,
           low + (bin + 1) * (high - low) / 50 as bin_high, coalesce(n, 0) as {count_alias}
    from (select *, unnest(range(50))::int as bin from ({ranges_query}))
    left join (select {group_by}, {BIN_SQL} as bin, count(*) as n
               from {table} join ({ranges_query}) using ({group_by})
               where v between low and high group by all) using ({group_by}, bin)
    """


def box_plot_sql(table: str, group_by: str, count_alias: str) -> str:
    """Build a query for the box plot statistics of ``v`` per group with non-null values."""
    return f"""
    with boxes as (
      select {group_by}, count(v) as {count_alias}, quantile_cont(v, 0.25) as q1,
             quantile_cont(v, 0.5) as median, quantile_cont(v, 0.75) as q3
      from {table} where v is not null group by all),
    whiskers as (
      select boxes.*, least(q1, min(v) filter (v >= q1 - 1.5 * (q3 - q1))) as whisker_low,
             greatest(q3, max(v) filter (v <= q3 + 1.5 * (q3 - q1))) as whisker_high
      from boxes join {table} using ({group_by}) group by {group_by}, {count_alias}, q1, median, q3)
    select whiskers.*, count(*) filter (v < whisker_low or v > whisker_high) as nb_outliers
    from whiskers join {table} using ({group_by}) group by all
    """


TABLE_SHAPES = f"with clean_orders as ({CLEANED_ORDERS})" + " union all ".join(f"""
    select '{table}' as table_name, count(*) as nb_rows, {len(schema)} as nb_columns,
           count(*) - (select count(*) from market_orders) as row_gap,
           '{", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)}' as schema_text
    from {table}
    """ for table, schema in {**RAW_SCHEMAS, "clean_orders": CLEAN_ORDERS}.items())

COLUMN_CARDINALITIES = " union all ".join(f"""
    select '{table}' as table_name, '{name}' as column_name, count({name}) as nb_distinct,
           count(*) as nb_distinct_with_null
    from (select distinct {name} from {table})
    """ for table in CARDINALITY_TABLES for name in RAW_SCHEMAS[table].names)

NULL_PROFILE = f"""
with {_unpivot_sql(CLEAN_ORDERS.names, "varchar")}
select column_name, count(*) - count(v) as nb_null, nb_null / count(*) as share_null,
       column_name in {tuple(STRUCTURAL_COLUMNS)} as is_structural,
       (select count(*) from cells where v is null) as total_null
from cells group by column_name
"""

NUMERIC_SUMMARY = f"""
with {_unpivot_sql([*NUMERIC_COLUMNS, "payment_check"], "double")}
select column_name, count(v) as nb_values, avg(v) as mean_value, stddev_samp(v) as std_value,
       min(v) as min_value, quantile_cont(v, 0.25) as q1, quantile_cont(v, 0.5) as median,
       quantile_cont(v, 0.75) as q3, max(v) as max_value
from cells group by all
"""

TIMESTAMP_SUMMARY = f"""
with {_unpivot_sql(TIME_COLUMNS, "timestamp")}
select column_name, count(v) as nb_values, min(v) as min_time, max(v) as max_time,
       make_timestamp(1000000 * floor(avg(epoch(v)::bigint))::bigint) as mean_time,
       make_timestamp(1000000 * floor(median(epoch(v)))::bigint) as median_time
from cells group by all
"""

CATEGORICAL_VALUES = f"""
with {_unpivot_sql(CATEGORICAL_COLUMNS, "varchar")}
select distinct column_name, v as category_value from cells
"""

_WHITESPACE_PATTERN = r"[\pZ\t-\r\x85]+"

CITY_SPELLINGS = f"""
with {_CLEANED_CTE}, cities as (
  select customer_city, lower(regexp_replace(customer_city, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')) as city
  from cleaned where customer_city is not null)
select city, count(distinct customer_city) as nb_spellings, count(*) as nb_orders,
       (select count(distinct customer_city) from cities) as total_spellings,
       (select count(distinct city) from cities) as total_cities
from cities group by city
"""

FIRST_ORDERS = f"""
select (row_number() over (order by order_purchase_timestamp nulls last, order_id))::int
         as row_rank, {", ".join(PREVIEW_COLUMNS)}
from ({CLEANED_ORDERS}) qualify row_rank <= 5
"""

ORDER_HISTOGRAMS = f"""
with {_unpivot_sql(MEASURES, "double")}
select *, nb_values / sum(nb_values) over (partition by column_name) / (bin_high - bin_low)
         as density
from ({histogram_sql("cells", range_sql("cells", "column_name"), "column_name", "nb_values")})
"""

CUSTOMER_DISTRIBUTIONS = f"""
with persons as (
  select coalesce(sum(nb_items), 0)::double as items, sum(total_payment_value)::double as spend,
         avg(review_score) as score
  from ({CLEANED_ORDERS}) where customer_unique_id is not null group by customer_unique_id),
cells as (unpivot persons on items, spend, score into name measure value v),
ranges as (
  from ({range_sql("cells", "measure")}) where measure = 'score'
  union all values ('items', 0, 8), ('spend', 0, 1500))
{histogram_sql("cells", "from ranges", "measure", "nb_customers")}
"""

VALUE_SHARES = f"""
with {_unpivot_sql(RANKED_COLUMNS, "varchar")},
totals as (
  select column_name, if(column_name = 'customer_state', count(*), count(v)) as total
  from cells group by column_name)
select column_name, v as category_value, count(*) as nb_orders, count(*) / total as share,
       row_number() over (partition by column_name order by count(*) desc, v) as row_rank
from cells join totals using (column_name) where v is not null group by column_name, v, total
"""

ORDER_COUNTS = f"""
select nb_orders, count(*) as nb_customers
from (select count(*) as nb_orders from ({CLEANED_ORDERS})
      where customer_unique_id is not null group by customer_unique_id)
group by all
"""

CORRELATIONS = f"""
with {_unpivot_sql(NUMERIC_COLUMNS, "double")}
select a.column_name as column_a, b.column_name as column_b, count(a.v + b.v) as nb_pairs,
       nullif(corr(a.v, b.v), 'nan'::double) as correlation
from cells a join cells b using (order_id) group by all
"""

# Compute in whole cents, which doubles represent exactly, to avoid rounding errors.
PAYMENT_BOX_PLOTS = f"""
with payments as (
  select preferred_product_category_name as category, customer_state as state,
         (100 * total_payment_value)::double as v from ({CLEANED_ORDERS})),
cells as (unpivot payments on category, state into name dimension value group_value)
select dimension, group_value, nb_orders, q1 / 100 as q1, median / 100 as median, q3 / 100 as q3,
       whisker_low / 100 as whisker_low, whisker_high / 100 as whisker_high
from ({box_plot_sql("cells", "dimension, group_value", "nb_orders")})
"""
