"""DuckDB reference queries for the data quality jobs."""

from buyerscope.plans.cleaning_sql import (
    CLEANED_ORDERS,
    ITEM_ROLLUP,
    PAYMENT_ROLLUP,
    DEDUPLICATED_REVIEWS,
)
from buyerscope.plans.exploration import NUMERIC_COLUMNS, TIME_COLUMNS
from buyerscope.plans.quality import KEY_CHECKS, MERGE_KEYS, VALID_RANGE_RULES

MISSING_KEYS = " union all ".join(
    f"""
    select '{check_name}' as check_name, k::varchar as key_value
    from (select {column} as k from {table} except select {ref_column} from {ref_table})
    where k is not null
    """ for check_name, ((table, column), (ref_table, ref_column)) in KEY_CHECKS.items()
)

CUSTOMER_KEY_CHECK = """
with c as (select customer_id from customers), o as (select customer_id from market_orders)
select *, only_in_customers = 0 and only_in_orders = 0 as same_keys
from (select (select count(*) from c) as nb_customer_rows,
             (select count(*) from o) as nb_order_rows,
             (select count(*) from (from c except all from o)) as only_in_customers,
             (select count(*) from (from o except all from c)) as only_in_orders)
"""

ORPHAN_ORDERS = """
from (select order_id, customer_unique_id, customer_state, order_status, order_purchase_timestamp,
             order_id not in (select order_id from order_items) as lacks_items,
             order_id not in (select order_id from order_payments) as lacks_payment
      from market_orders left join customers using (customer_id))
where lacks_items or lacks_payment
"""

DUPLICATE_KEYS = " union all ".join(f"""
    select '{table}' as table_name, '{",".join(key_columns)}' as key_columns,
           coalesce(sum(n), 0)::bigint as nb_rows, count(*) as nb_keys,
           count(*) filter (n > 1) as nb_repeated_keys,
           (coalesce(sum(n), 0) - count(*))::bigint as nb_surplus_rows,
           coalesce(max(n), 0) as max_rows_per_key
    from (select count(*) as n from {table} group by {", ".join(key_columns)})
    """ for table, key_columns in MERGE_KEYS)

REPEAT_CUSTOMER_ROWS = """
select *, row_number() over (partition by customer_unique_id order by customer_id) as occurrence
from customers qualify occurrence > 1
"""

ADDITIONAL_PAYMENTS = """
with numbered as (
  select order_id, (row_number() over w)::int as occurrence, * exclude (order_id),
         row_number() over w > rank() over w as is_repeat
  from order_payments window w as (partition by order_id order by payment_sequential))
select *, row_number() over (order by order_id, occurrence) as row_rank
from numbered where occurrence > 1
"""

CONFLICTING_REVIEWS = f"""
select row_seq, review_id, order_id, review_score, nb_same_review, nb_same_order,
       customer_unique_id, row_seq in (select row_seq from ({DEDUPLICATED_REVIEWS})) as is_kept
from (select *, count(*) over (partition by review_id) as nb_same_review,
             count(*) over (partition by order_id) as nb_same_order from order_reviews)
left join market_orders using (order_id) left join customers using (customer_id)
where nb_same_review > 1 or nb_same_order > 1
"""

PAYMENT_MISMATCHES = f"""
select *, row_number() over (order by payment_check desc, order_id) as row_rank
from (select order_id,
             abs(total_price + total_freight_value - total_payment_value)::decimal(18, 2)
               as payment_check,
             total_price, total_freight_value, nb_items, nb_payments, total_payment_value
      from ({ITEM_ROLLUP}) join ({PAYMENT_ROLLUP}) using (order_id))
where payment_check > 1
"""

_RANGE_CHECK_RESULTS = " union all ".join(
    [
        f"select '{c}', {c} {VALID_RANGE_RULES.get(c, '> 0')} from cleaned"
        for c in NUMERIC_COLUMNS
    ]
    + [
        f"select '{c}', year({c}) in (2016, 2017, 2018) from cleaned"
        for c in TIME_COLUMNS
    ]
)

RANGE_VIOLATIONS = f"""
with cleaned as materialized ({CLEANED_ORDERS}), verdicts (column_name, plausible) as ({_RANGE_CHECK_RESULTS})
select column_name, count(plausible) as nb_checked,
       count(*) filter (not plausible) as nb_violations, nb_violations = 0 as passed
from verdicts group by column_name
"""

SHIPPING_LIMIT_OUTLIERS = f"""
select order_id, order_status, order_purchase_timestamp, shipping_limit_date, seller_id
from ({CLEANED_ORDERS}) where shipping_limit_date > timestamp '2018-12-31 23:59:59'
"""

MISSING_DELIVERIES = """
select order_status, count(*) as nb_orders,
       count(*) - count(order_delivered_carrier_date) as nb_no_carrier_date,
       count(*) - count(order_delivered_customer_date) as nb_no_customer_date,
       count(*) - count(coalesce(order_delivered_carrier_date, order_delivered_customer_date))
         as nb_no_dates
from market_orders where order_id in (select order_id from order_payments) group by all
"""
