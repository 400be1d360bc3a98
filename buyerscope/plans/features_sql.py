"""DuckDB reference queries for the feature jobs."""

from collections.abc import Sequence

from buyerscope.operators.customers import (
    CATEGORICAL_FEATURES,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    RFMS,
)
from buyerscope.plans.cleaning_sql import (
    CLEANED_ORDERS,
    DEDUPLICATED_REVIEWS,
    most_frequent_sql,
)

_CUSTOMER_ORDERS_CTE = (
    f"bought as (from ({CLEANED_ORDERS}) where customer_unique_id is not null)"
)
_CUSTOMER_KEY = "customer_unique_id"

COUNTED_ORDERS = f"""
select customer_unique_id, order_purchase_timestamp, paid, review_score
from market_orders
join customers using (customer_id)
join (select order_id, sum(payment_value) as paid from order_payments group by all) using (order_id)
left join ({DEDUPLICATED_REVIEWS}) using (order_id)
where order_status <> 'delivered'
   or (order_delivered_carrier_date is not null and order_delivered_customer_date is not null)
"""

RFMS_AGGREGATES = """
count(*) as nb_orders, epoch(max(order_purchase_timestamp)) as last_order_time,
sum(paid)::decimal(18, 2) as total_payment_value, avg(review_score) as mean_review_score
"""

CUSTOMER_RFMS = (
    f"select {_CUSTOMER_KEY}, {RFMS_AGGREGATES} from ({COUNTED_ORDERS}) group by all"
)

HISTORY_MIDPOINT = f"""
select make_timestamp((epoch_us(min(order_purchase_timestamp))
                       + epoch_us(max(order_purchase_timestamp))) // 2)
from ({CLEANED_ORDERS})
"""

MID_HISTORY_RFMS = f"""
select {_CUSTOMER_KEY}, {RFMS_AGGREGATES} from ({COUNTED_ORDERS})
where order_purchase_timestamp < ({HISTORY_MIDPOINT}) group by all
"""

ORDER_TIMING = f"""
with {_CUSTOMER_ORDERS_CTE}, gaps as (
  select {_CUSTOMER_KEY}, order_purchase_timestamp as t,
         epoch(t) - epoch(lag(t) over (partition by {_CUSTOMER_KEY} order by t)) as gap
  from bought)
select {_CUSTOMER_KEY}, count(*) as nb_orders, list(t order by t) as order_times,
       min(t) as first_order_at, max(t) as last_order_at,
       coalesce(floor(avg(gap) / 86400), 0)::bigint as mean_time_between_orders,
       floor((epoch(max(t)) - epoch(timestamp '2016-01-01 00:00:01')) / 86400)::bigint
         as last_order_day
from gaps group by all
"""

BASKET_FEATURES = f"""
with {_CUSTOMER_ORDERS_CTE}
select {_CUSTOMER_KEY}, coalesce(sum(nb_items), 0)::bigint as total_nb_items,
       avg(nb_items) as mean_nb_items, avg(total_price) as mean_price,
       avg(total_freight_value) as mean_freight_value,
       any_value(winner) as preferred_product_category_name
from bought
left join ({most_frequent_sql("bought", _CUSTOMER_KEY, "preferred_product_category_name")})
  using ({_CUSTOMER_KEY})
group by {_CUSTOMER_KEY}
"""


def _non_empty_share_sql(column: str) -> str:
    return f"avg((coalesce({column}, '') not in ('', 'Not applicable'))::int)"


REVIEW_FEATURES = f"""
with {_CUSTOMER_ORDERS_CTE}
select {_CUSTOMER_KEY}, {_non_empty_share_sql("review_id")} as share_review,
       {_non_empty_share_sql("review_comment_title")} as share_review_comment_title,
       {_non_empty_share_sql("review_comment_message")} as share_review_comment_message,
       avg(review_score) as mean_review_score,
       floor(avg(coalesce(epoch(review_answer_timestamp) - epoch(order_delivered_customer_date), 0))
             / 86400)::bigint as mean_time_for_review
from bought group by all
"""

PAYMENT_FEATURES = f"""
with {_CUSTOMER_ORDERS_CTE}
select {_CUSTOMER_KEY}, any_value(winner) as preferred_payment_type,
       sum(bought.total_payment_value)::decimal(18, 2) as total_payment_value,
       avg(bought.total_payment_value) as mean_payment_value
from bought
left join ({most_frequent_sql("bought", _CUSTOMER_KEY, "preferred_payment_type")}) using ({_CUSTOMER_KEY})
group by {_CUSTOMER_KEY}
"""

FIRST_ADDRESSES = f"""
with {_CUSTOMER_ORDERS_CTE}
select {_CUSTOMER_KEY}, customer_state, customer_geolocation_lat, customer_geolocation_lng from bought
qualify row_number() over (partition by {_CUSTOMER_KEY} order by order_purchase_timestamp, order_id) = 1
"""

CUSTOMER_FEATURES = f"""
select {_CUSTOMER_KEY}, {", ".join(MODEL_FEATURES)}
from (select *, epoch(last_order_at) as last_order_time, epoch(first_order_at) as first_order_time
      from ({ORDER_TIMING}))
join ({FIRST_ADDRESSES}) using ({_CUSTOMER_KEY}) join ({BASKET_FEATURES}) using ({_CUSTOMER_KEY})
join ({REVIEW_FEATURES}) using ({_CUSTOMER_KEY}) join ({PAYMENT_FEATURES}) using ({_CUSTOMER_KEY})
"""


def statistics_sql(
    source_sql: str, group_by: str = "", features: Sequence[str] = tuple(RFMS)
) -> str:
    """Build a query for each feature's mean (``m_``) and post-imputation stddev (``d_``) per group."""
    window = f"partition by {group_by}" if group_by else ""
    imputed_exprs = (
        f"coalesce({f}::double, avg({f}) over ({window})) as filled_{f}"
        for f in features
    )
    stat_exprs = (
        f"avg({f}) as m_{f}, if(min({f}) < max({f}), stddev_pop(filled_{f}), 1) as d_{f}"
        for f in features
    )
    return f"""
    select {group_by and group_by + ","} {", ".join(stat_exprs)}
    from (select *, {", ".join(imputed_exprs)} from ({source_sql})) group by all
    """


def scaled_sql(features: Sequence[str] = tuple(RFMS)) -> str:
    """Build the z-score (``z_``) expressions for rows joined to their ``statistics_sql`` result."""
    return ", ".join(
        f"coalesce(({f}::double - m_{f}) / d_{f}, 0) as z_{f}" for f in features
    )


SCALED_RFMS = f"""
with persons as materialized ({CUSTOMER_RFMS})
select {_CUSTOMER_KEY}, {scaled_sql()} from persons, ({statistics_sql("from persons")})
"""

FROZEN_SCALED_RFMS = f"""
select {_CUSTOMER_KEY}, {scaled_sql()} from ({CUSTOMER_RFMS}), ({statistics_sql(MID_HISTORY_RFMS)})
"""


def _fill_with_mode_sql(column: str) -> str:
    return f"""coalesce({column}, (select {column} from persons where {column} is not null
                                   group by 1 order by count(*) desc, 1 limit 1))"""


ENCODED_STATES = f"""
with persons as materialized ({FIRST_ADDRESSES})
select *, (dense_rank() over (order by customer_state) - 1)::int as state_code
from ({SCALED_RFMS})
join (select {_CUSTOMER_KEY}, {_fill_with_mode_sql("customer_state")} as customer_state from persons)
  using ({_CUSTOMER_KEY})
"""

_UNPIVOTED_NUMERIC_FEATURES = " union all ".join(
    f"select {_CUSTOMER_KEY}, {index} as slot, '{name}' as feature, z_{name} as feature_value from scaled"
    for index, name in enumerate(NUMERIC_FEATURES)
)
_UNPIVOTED_CATEGORICAL_FEATURES = " union all ".join(
    f"select {_CUSTOMER_KEY}, {index} as place, '{name}' as name, {_fill_with_mode_sql(name)} as v from persons"
    for index, name in enumerate(CATEGORICAL_FEATURES)
)

MODEL_MATRIX = f"""
with persons as materialized ({CUSTOMER_FEATURES}),
scaled as materialized (
  select {_CUSTOMER_KEY}, {scaled_sql(NUMERIC_FEATURES)}
  from persons, ({statistics_sql("from persons", features=NUMERIC_FEATURES)}))
{_UNPIVOTED_NUMERIC_FEATURES}
union all
select {_CUSTOMER_KEY}, (16 + dense_rank() over (order by place, v))::int, name || '=' || v, 1
from ({_UNPIVOTED_CATEGORICAL_FEATURES}) where v is not null
"""
