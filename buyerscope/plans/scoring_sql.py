"""DuckDB SQL reference queries for the scoring jobs."""

from itertools import combinations

from buyerscope.operators.customers import NUMERIC_FEATURES, RFMS
from buyerscope.plans.cleaning_sql import most_frequent_sql
from buyerscope.plans.exploration_sql import (
    BIN_SQL,
    box_plot_sql,
    histogram_sql,
    range_sql,
)
from buyerscope.plans.features import Z_RFMS
from buyerscope.plans.features_sql import (
    CUSTOMER_FEATURES,
    CUSTOMER_RFMS,
    FIRST_ADDRESSES,
    SCALED_RFMS,
)
from buyerscope.plans.scoring import DEPLOYED_CENTRES, PLOT_AXES, PERSONA_LABELS


def nearest_centre_sql(scaled_query: str) -> str:
    """Build a query that adds each scaled row's nearest deployed centre and squared distance."""
    distance_exprs = ", ".join(
        " + ".join(f"pow({z} - ({x}), 2)" for z, x in zip(Z_RFMS, centre))
        for centre in DEPLOYED_CENTRES
    )
    return f"""
    select * exclude (distances), list_position(distances, list_min(distances)) - 1 as cluster,
           list_min(distances) as squared_distance
    from (select *, [{distance_exprs}] as distances from ({scaled_query}))
    """


ASSIGNED_SEGMENTS = f"""
select customer_unique_id, cluster, squared_distance from ({nearest_centre_sql(SCALED_RFMS)})
"""

_MEMBERS_CTE = f"""members as materialized (
  from ({nearest_centre_sql(SCALED_RFMS)}) join ({CUSTOMER_RFMS}) using (customer_unique_id))"""
_MEMBER_ADDRESSES_CTE = f"""{_MEMBERS_CTE}, located as materialized (
  from members join ({FIRST_ADDRESSES}) using (customer_unique_id))"""
_UNPIVOTED_FEATURES = " union all ".join(
    f"select customer_unique_id, cluster, '{name}' as feature, {name}::double as v from members"
    for name in RFMS
)
_FEATURE_VALUES_CTE = f"{_MEMBERS_CTE}, cells as ({_UNPIVOTED_FEATURES})"

SEGMENT_INERTIA = f"""
with {_MEMBERS_CTE}
select cluster::int as cluster, count(squared_distance) as nb_customers,
       coalesce(sum(squared_distance), 0) as inertia,
       (select coalesce(sum(squared_distance), 0) from members) as total_inertia
from range({len(DEPLOYED_CENTRES)}) centres (cluster) left join members using (cluster) group by 1
"""

DAVIES_BOULDIN = f"""
with {_MEMBERS_CTE},
centroids as (
  select cluster, [{", ".join(f"avg({z})" for z in Z_RFMS)}] as centroid from members group by all),
spread as (
  select cluster, centroid, count(*) as nb_customers,
         avg(list_distance([{", ".join(Z_RFMS)}], centroid)) as scatter
  from members join centroids using (cluster) group by all)
select *, avg(worst_ratio) over () as davies_bouldin
from (select a.cluster, a.nb_customers, a.scatter,
             max(if(a.centroid = b.centroid, 0,
                    (a.scatter + b.scatter) / list_distance(a.centroid, b.centroid))) as worst_ratio
      from spread a left join spread b on a.cluster <> b.cluster group by all)
"""

SEGMENT_PROFILE = f"""
with {_MEMBER_ADDRESSES_CTE}
select cluster, 'Cluster ' || (cluster + 1) as cluster_name, count(*) as nb_customers,
       count(*) / (select count(*) from members) as prop_customers,
       avg(nb_orders) as mean_nb_orders, max(nb_orders) as max_nb_orders,
       min(nb_orders) as min_nb_orders,
       make_timestamp(1000000 * (sum(last_order_time::bigint) // count(*))::bigint)
         as mean_last_order_time,
       make_timestamp(1000000 * max(last_order_time)::bigint) as max_last_order_time,
       make_timestamp(1000000 * min(last_order_time)::bigint) as min_last_order_time,
       avg(total_payment_value) as mean_total_payment_value,
       max(total_payment_value) as max_total_payment_value,
       min(total_payment_value) as min_total_payment_value,
       avg(mean_review_score) as mean_mean_review_score,
       max(mean_review_score) as max_mean_review_score,
       min(mean_review_score) as min_mean_review_score,
       any_value(winner) as mode_customer_state,
       any_value(votes) / count(*) as mode_share_customer_state
from members left join ({most_frequent_sql("located", "cluster", "customer_state")}) using (cluster)
group by cluster
"""

SEGMENT_HISTOGRAMS = f"""
with {_FEATURE_VALUES_CTE}
{histogram_sql("cells", range_sql("cells", "cluster, feature"), "cluster, feature", "nb_customers")}
"""

SEGMENT_STATES = f"""
with {_MEMBER_ADDRESSES_CTE}
from (select cluster, customer_state, count(*) as nb_customers,
             count(*) / sum(count(*)) over (partition by cluster) as share
      from located group by cluster, customer_state)
where customer_state is not null
"""

SEGMENT_BOX_PLOTS = f"with {_FEATURE_VALUES_CTE} from ({box_plot_sql('cells', 'cluster, feature', 'nb_values')})"

SEGMENT_GRIDS = f"""
with {_FEATURE_VALUES_CTE}, placed as (
  select customer_unique_id, cluster, feature, {BIN_SQL} as bin
  from cells join ({range_sql("cells", "feature")}) using (feature) where v is not null)
select cluster, x.feature as feature_x, y.feature as feature_y, x.bin as bin_x, y.bin as bin_y,
       count(*) as nb_customers
from placed x join placed y using (customer_unique_id, cluster)
where (x.feature, y.feature) in {tuple(combinations(PLOT_AXES, 2))} group by all
"""

_PERSONA_LABEL_EXPRS = ", ".join(
    f"{list(labels)}[1 + (avg(z_{name}) >= -0.35)::int + (avg(z_{name}) > 0.35)::int]"
    for name, labels in PERSONA_LABELS.items()
)

SEGMENT_PERSONAS = f"""
with {_MEMBERS_CTE}
select cluster, count(*) as nb_customers, concat_ws(', ', {_PERSONA_LABEL_EXPRS}) as persona
from members group by cluster
"""

SEGMENT_CONTRASTS = f"""
with numbers as (
  select cluster, {", ".join(f"{name}::double as {name}" for name in NUMERIC_FEATURES)}
  from ({CUSTOMER_FEATURES}) join ({ASSIGNED_SEGMENTS}) using (customer_unique_id)),
cells as materialized (
  select *, avg(v) over (partition by cluster, feature) as own_mean
  from (unpivot numbers on columns(* exclude (cluster)) into name feature value v)),
overall as (
  select feature, avg(v) as overall_mean, nullif(var_pop(v), 0) as total, var_pop(own_mean) as apart
  from cells group by all)
select cluster, feature, count(*) as nb_values, avg(v) as mean_value, overall_mean,
       (avg(v) - overall_mean) / sqrt(total) as contrast, apart / total as explained_share
from cells join overall using (feature) group by cluster, feature, overall_mean, total, apart
"""
