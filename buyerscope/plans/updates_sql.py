"""DuckDB SQL reference queries for the order update jobs."""

from buyerscope.operators.customers import RFMS
from buyerscope.operators.order_updates import REQUIRED_COLUMNS, TIME_COLUMNS
from buyerscope.plans.features_sql import (
    CUSTOMER_RFMS,
    MID_HISTORY_RFMS,
    scaled_sql,
    statistics_sql,
)
from buyerscope.plans.scoring_sql import nearest_centre_sql
from buyerscope.sources.schemas import DELIVERY_COLUMNS

_TIMESTAMP_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
)


def _parse_timestamp_sql(column: str) -> str:
    is_well_formed = f"regexp_full_match(u.{column}, '{_TIMESTAMP_PATTERN}') and u.{column} not like '0000%'"
    return f"(case when {is_well_formed} then try_cast(u.{column} as timestamp) end)"


def _is_malformed_sql(column: str) -> str:
    null_markers = "'', 'Not applicable'" if column in DELIVERY_COLUMNS else "''"
    return f"(coalesce(u.{column}, '') not in ({null_markers}) and {_parse_timestamp_sql(column)} is null)"


PARSED_UPDATES = f"""
select update_seq, order_id, customer_id, order_status,
       {", ".join(f"{_parse_timestamp_sql(name)} as {name}" for name in TIME_COLUMNS)},
       {" + ".join(f"{_is_malformed_sql(name)}::int" for name in TIME_COLUMNS)} as nb_malformed,
       case {" ".join(f"when {_is_malformed_sql(name)} then '{name}'" for name in TIME_COLUMNS)} end
         as first_malformed
from (select distinct * from order_updates) u
"""

UPDATED_ORDERS = f"""
with applied as (
  select * exclude (update_seq, nb_malformed, first_malformed), update_seq from ({PARSED_UPDATES})
  where nb_malformed = 0 and {" and ".join(f"{name} is not null" for name in REQUIRED_COLUMNS)}
  qualify row_number() over (partition by order_id order by update_seq desc) = 1)
from applied
union all
select *, null from market_orders where order_id not in (select order_id from applied)
"""


def _score_with_frozen_model_sql(customers_query: str) -> str:
    frozen_stats = statistics_sql(MID_HISTORY_RFMS)
    return nearest_centre_sql(
        f"select p.*, {scaled_sql()} from ({customers_query}) p, ({frozen_stats})"
    )


_UPDATED_RFMS = CUSTOMER_RFMS.replace("from market_orders", f"from ({UPDATED_ORDERS})")

REFRESHED_SEGMENTS = f"""
select customer_unique_id, {", ".join(f"a.{name}" for name in RFMS)},
       b.cluster as previous_cluster, a.cluster,
       case when b.cluster is null then 'new' when a.cluster is null then 'removed'
            when {" or ".join(f"a.{name} is distinct from b.{name}" for name in RFMS)}
            then 'changed' else 'same' end as change
from ({_score_with_frozen_model_sql(CUSTOMER_RFMS)}) b
full join ({_score_with_frozen_model_sql(_UPDATED_RFMS)}) a using (customer_unique_id)
"""
