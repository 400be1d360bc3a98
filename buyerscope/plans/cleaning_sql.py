"""DuckDB SQL equivalents of the cleaning jobs, over views named after the raw tables."""

from buyerscope.operators.orders import EXTRA_TRANSLATIONS, PRODUCT_MEANS
from buyerscope.sources.schemas import CLEAN_ORDERS

ZIP_CENTROIDS = """
select geolocation_zip_code_prefix, count(*) as nb_points,
       avg(geolocation_lat) as geolocation_lat, avg(geolocation_lng) as geolocation_lng
from geolocation group by all
"""

GEOCODED_CUSTOMERS = f"""
select c.*, z.geolocation_lat as customer_geolocation_lat,
       z.geolocation_lng as customer_geolocation_lng
from customers c
left join ({ZIP_CENTROIDS}) z on z.geolocation_zip_code_prefix = c.customer_zip_code_prefix
"""

TRANSLATED_PRODUCTS = f"""
select p.* replace (coalesce(t.product_category_name_english, x.english) as product_category_name)
from products p
left join category_translation t on t.product_category_name = p.product_category_name
left join (values {", ".join(map(repr, EXTRA_TRANSLATIONS.items()))}) x (original, english)
  on x.original = p.product_category_name
"""


def most_frequent_sql(table: str, key: str, column: str) -> str:
    """Build a query for the non-null mode (``winner``) and its count (``votes``) per key.

    Ties resolve to the smallest value.
    """
    return f"""
    select {key}, {column} as winner, count(*) as votes from {table}
    where {column} is not null group by {key}, {column}
    qualify row_number() over (partition by {key} order by count(*) desc, {column}) = 1
    """


ITEM_ROLLUP = f"""
with units as (from order_items left join ({TRANSLATED_PRODUCTS}) using (product_id))
select order_id,
       list(product_id order by order_item_id) as product_id,
       list(seller_id order by order_item_id) as seller_id,
       first(shipping_limit_date order by order_item_id) as shipping_limit_date,
       max(order_item_id) as nb_items,
       sum(price)::decimal(18, 2) as total_price,
       sum(freight_value)::decimal(18, 2) as total_freight_value,
       avg(price) as mean_price, avg(freight_value) as mean_freight_value,
       any_value(winner) as preferred_product_category_name,
       {", ".join(f"avg({source}) as {alias}" for alias, source in PRODUCT_MEANS.items())}
from units
left join ({most_frequent_sql("units", "order_id", "product_category_name")}) using (order_id)
group by order_id
"""

PAYMENT_ROLLUP = f"""
select order_id, max(payment_sequential) as nb_payments,
       any_value(winner) as preferred_payment_type,
       round_even(avg(payment_installments), 0)::int as mean_payment_installments,
       sum(payment_value)::decimal(18, 2) as total_payment_value,
       avg(payment_value) as mean_payment_value,
       max(payment_value) as max_payment_value, min(payment_value) as min_payment_value
from order_payments
left join ({most_frequent_sql("order_payments", "order_id", "payment_type")}) using (order_id)
group by order_id
"""

DEDUPLICATED_REVIEWS = """
select row_seq, order_id, * exclude (row_seq, order_id)
from (from order_reviews qualify row_number() over (partition by order_id order by row_seq) = 1)
qualify row_number() over (partition by review_id order by row_seq) = 1
"""

CLEANED_ORDERS = f"""
select {", ".join(CLEAN_ORDERS.names)}
from ({PAYMENT_ROLLUP})
left join market_orders using (order_id)
left join ({GEOCODED_CUSTOMERS}) using (customer_id)
left join ({ITEM_ROLLUP}) using (order_id)
left join ({DEDUPLICATED_REVIEWS}) using (order_id)
where order_status is distinct from 'delivered'
   or (order_delivered_carrier_date is not null and order_delivered_customer_date is not null)
"""

REJECTED_ORDERS = """
select order_id, customer_id, order_status, order_purchase_timestamp,
       case when order_id not in (select order_id from order_payments) then 'no_payment'
            when order_status <> 'delivered' then null
            when order_delivered_carrier_date is null then 'no_carrier_date'
            when order_delivered_customer_date is null then 'no_customer_date' end as reason
from market_orders where reason is not null
"""

REMOVAL_COUNTS = f"""
with known as (select order_id from market_orders union select order_id from order_payments),
removed as (
  select step, reason, count(order_id) as nb_removed
  from (values (1, 'no_payment'), (2, 'no_carrier_date'), (3, 'no_customer_date')) s (step, reason)
  left join ({REJECTED_ORDERS}) using (reason) group by all),
remaining as (
  select *, ((select count(*) from known) - sum(nb_removed) over (order by step))::bigint as n
  from removed)
select step, reason, n + nb_removed as nb_before, nb_removed, n as nb_after from remaining
"""
