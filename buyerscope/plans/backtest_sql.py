"""DuckDB SQL equivalents of the backtest jobs that do not fit a model."""

from buyerscope.operators.customers import RFMS
from buyerscope.plans.cleaning_sql import CLEANED_ORDERS
from buyerscope.plans.features_sql import (
    COUNTED_ORDERS,
    FROZEN_SCALED_RFMS,
    MID_HISTORY_RFMS,
    HISTORY_MIDPOINT,
    RFMS_AGGREGATES,
    scaled_sql,
    statistics_sql,
)
from buyerscope.plans.scoring_sql import nearest_centre_sql

SCHEDULE = f"""
with purchases as materialized (select order_purchase_timestamp as t from ({CLEANED_ORDERS})),
anchors (anchor, start) as (
  select 'middle', ({HISTORY_MIDPOINT})
  union all select 'recent', max(t) - interval 80 days from purchases),
dates as (
  select anchor, step::int as step, start + to_days(7 * step::int) as cutoff
  from anchors, range(17) steps (step) where start is not null)
select *, (select count(*) from purchases where t < cutoff) as nb_orders,
       cutoff > (select max(t) from purchases) as past_end
from dates
"""

SNAPSHOTS = f"""
select anchor, step, cutoff, customer_unique_id, {RFMS_AGGREGATES}
from ({SCHEDULE}) join ({COUNTED_ORDERS}) on order_purchase_timestamp < cutoff group by all
"""


def _labels_sql(fit_query: str, group_by: str) -> str:
    return nearest_centre_sql(f"""
    select anchor, step, customer_unique_id, {scaled_sql()}
    from snapshots left join ({statistics_sql(fit_query, group_by)}) using ({group_by})
    """)


def _pair_count_sql(alias: str, label_columns: str) -> str:
    return f"""
    left join (select anchor, step, sum(n * (n - 1) / 2) as {alias}
               from (select anchor, step, count(*) as n from labels group by anchor, step{label_columns})
               group by all) using (anchor, step)
    """


STABILITY = f"""
with snapshots as materialized ({SNAPSHOTS}),
labels as materialized (
  select anchor, step, frozen.cluster as a, own.cluster as b
  from ({_labels_sql("from snapshots where step = 0", "anchor")}) frozen
  join ({_labels_sql("from snapshots", "anchor, step")}) own using (anchor, step, customer_unique_id)),
series as (
  select anchor, step, cutoff, coalesce(persons, 0) as nb_customers,
         coalesce(changed, 0) as nb_changed, in_a * in_b / nullif(in_all, 0) as expected,
         coalesce((in_both - expected) / nullif((in_a + in_b) / 2 - expected, 0), 1) as ari
  from ({SCHEDULE})
  left join (select anchor, step, count(*) as persons, count(*) filter (a <> b) as changed
             from labels group by all) using (anchor, step)
  {_pair_count_sql("in_both", ", a, b")} {_pair_count_sql("in_a", ", a")} {_pair_count_sql("in_b", ", b")}
  {_pair_count_sql("in_all", "")}
  where step > 0)
select * exclude (expected),
       step is not distinct from min(step) filter (ari < 0.8) over (partition by anchor)
         as first_below
from series
"""

_SCALED_MID_HISTORY = f"""
select customer_unique_id, {scaled_sql()}
from ({MID_HISTORY_RFMS}), ({statistics_sql(MID_HISTORY_RFMS)})
"""

MIGRATION = f"""
select *, nb_customers / sum(nb_customers) over (partition by from_cluster) as share
from (select coalesce(earlier.cluster, -1) as from_cluster, today.cluster as to_cluster,
             count(*) as nb_customers
      from ({nearest_centre_sql(FROZEN_SCALED_RFMS)}) today
      left join ({nearest_centre_sql(_SCALED_MID_HISTORY)}) earlier using (customer_unique_id) group by all)
"""

REPURCHASE = f"""
select cluster, count(*) as nb_customers, count(orders) / count(*) as share_returning,
       coalesce(sum(orders), 0)::bigint as nb_later_orders,
       coalesce(sum(spend), 0)::decimal(18, 2) as later_payment_value
from ({nearest_centre_sql(_SCALED_MID_HISTORY)})
left join (select customer_unique_id, count(*) as orders, sum(paid) as spend
           from ({COUNTED_ORDERS}) where order_purchase_timestamp >= ({HISTORY_MIDPOINT})
           group by all) using (customer_unique_id)
group by cluster
"""

_UNPIVOTED_STATISTICS = " union all ".join(
    f"select anchor, step, cutoff, '{feature}' as feature, m_{feature} as mean_value,"
    f" d_{feature} as deviation from learned"
    for feature in RFMS
)

FEATURE_DRIFT = f"""
with learned as materialized ({statistics_sql(SNAPSHOTS, "anchor, step, cutoff")}),
listed as ({_UNPIVOTED_STATISTICS})
select later.*, (later.mean_value - frozen.mean_value) / frozen.deviation as mean_shift,
       later.deviation / frozen.deviation as deviation_ratio
from listed later join listed frozen using (anchor, feature)
where later.step > 0 and frozen.step = 0
"""
