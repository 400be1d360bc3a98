"""DuckDB SQL equivalent of the serialized fields returned by the CSV export job."""

from buyerscope.plans.cleaning_sql import CLEANED_ORDERS
from buyerscope.sources.schemas import STRUCTURAL_COLUMNS

_NULL_MARKED_COLUMNS = ", ".join(
    f"nullif(coalesce({name}::varchar, 'Not applicable'), '') as {name}"
    for name in STRUCTURAL_COLUMNS
)

EXPORTED_FIELDS = f"""
select order_id,
       '["' || array_to_string(product_id, '","') || '"]' as product_id,
       '["' || array_to_string(seller_id, '","') || '"]' as seller_id,
       order_approved_at::varchar as order_approved_at, {_NULL_MARKED_COLUMNS},
       total_payment_value::varchar as total_payment_value
from ({CLEANED_ORDERS})
"""
