"""DuckDB reference query for the final state of the weekly feature table."""

from buyerscope.plans.backtest_sql import SNAPSHOTS
from buyerscope.plans.features_sql import CUSTOMER_RFMS

WEEKLY_RFMS = f"""
from ({CUSTOMER_RFMS})
join (select customer_unique_id, min(step) as first_step,
             first(step order by nb_orders desc, step) as last_step
      from ({SNAPSHOTS}) where anchor = 'recent' group by all) using (customer_unique_id)
"""
