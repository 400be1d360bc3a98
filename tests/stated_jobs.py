"""Maps each job that can be expressed in SQL to its reference query."""

from buyerscope.plans import (
    backtest,
    backtest_sql,
    cleaning,
    cleaning_sql,
    exchange,
    exchange_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    maintenance,
    maintenance_sql,
    quality,
    quality_sql,
    scoring,
    scoring_sql,
    updates,
    updates_sql,
)

JOB_TO_SQL = {
    cleaning.zip_centroids: cleaning_sql.ZIP_CENTROIDS,
    cleaning.geocode_customers: cleaning_sql.GEOCODED_CUSTOMERS,
    cleaning.translate_categories: cleaning_sql.TRANSLATED_PRODUCTS,
    cleaning.order_item_rollup: cleaning_sql.ITEM_ROLLUP,
    cleaning.order_payment_rollup: cleaning_sql.PAYMENT_ROLLUP,
    cleaning.dedup_reviews: cleaning_sql.DEDUPLICATED_REVIEWS,
    cleaning.clean_orders: cleaning_sql.CLEANED_ORDERS,
    cleaning.cleaning_report: cleaning_sql.REMOVAL_COUNTS,
    cleaning.rejected_orders: cleaning_sql.REJECTED_ORDERS,
    exchange.export_clean_orders_csv: exchange_sql.EXPORTED_FIELDS,
    updates.parse_order_timestamps: updates_sql.PARSED_UPDATES,
    updates.upsert_order_updates: updates_sql.UPDATED_ORDERS,
    quality.missing_keys: quality_sql.MISSING_KEYS,
    quality.customer_key_check: quality_sql.CUSTOMER_KEY_CHECK,
    quality.orphan_orders: quality_sql.ORPHAN_ORDERS,
    quality.duplicate_key_report: quality_sql.DUPLICATE_KEYS,
    quality.repeat_customer_rows: quality_sql.REPEAT_CUSTOMER_ROWS,
    quality.further_payments: quality_sql.ADDITIONAL_PAYMENTS,
    quality.conflicting_reviews: quality_sql.CONFLICTING_REVIEWS,
    quality.payment_reconciliation: quality_sql.PAYMENT_MISMATCHES,
    quality.range_checks: quality_sql.RANGE_VIOLATIONS,
    quality.far_shipping_limits: quality_sql.SHIPPING_LIMIT_OUTLIERS,
    quality.missing_deliveries_by_status: quality_sql.MISSING_DELIVERIES,
    exploration.table_shapes: exploration_sql.TABLE_SHAPES,
    exploration.column_cardinalities: exploration_sql.COLUMN_CARDINALITIES,
    exploration.null_profile: exploration_sql.NULL_PROFILE,
    exploration.numeric_summary: exploration_sql.NUMERIC_SUMMARY,
    exploration.timestamp_summary: exploration_sql.TIMESTAMP_SUMMARY,
    exploration.categorical_values: exploration_sql.CATEGORICAL_VALUES,
    exploration.city_spelling_variants: exploration_sql.CITY_SPELLINGS,
    exploration.preview_clean_orders: exploration_sql.FIRST_ORDERS,
    exploration.order_histograms: exploration_sql.ORDER_HISTOGRAMS,
    exploration.customer_distributions: exploration_sql.CUSTOMER_DISTRIBUTIONS,
    exploration.order_value_shares: exploration_sql.VALUE_SHARES,
    exploration.order_count_distribution: exploration_sql.ORDER_COUNTS,
    exploration.correlation_matrix: exploration_sql.CORRELATIONS,
    exploration.payment_box_stats: exploration_sql.PAYMENT_BOX_PLOTS,
    features.customer_features: features_sql.CUSTOMER_FEATURES,
    features.customer_rfms: features_sql.CUSTOMER_RFMS,
    features.customer_order_timing: features_sql.ORDER_TIMING,
    features.customer_basket_features: features_sql.BASKET_FEATURES,
    features.customer_review_features: features_sql.REVIEW_FEATURES,
    features.customer_payment_features: features_sql.PAYMENT_FEATURES,
    features.scale_rfms: features_sql.SCALED_RFMS,
    features.scale_rfms_frozen: features_sql.FROZEN_SCALED_RFMS,
    features.encode_customer_state: features_sql.ENCODED_STATES,
    features.encode_customer_features: features_sql.MODEL_MATRIX,
    scoring.assign_segments: scoring_sql.ASSIGNED_SEGMENTS,
    scoring.segment_inertia: scoring_sql.SEGMENT_INERTIA,
    scoring.davies_bouldin_score: scoring_sql.DAVIES_BOULDIN,
    scoring.segment_profile: scoring_sql.SEGMENT_PROFILE,
    scoring.segment_personas: scoring_sql.SEGMENT_PERSONAS,
    scoring.segment_contrasts: scoring_sql.SEGMENT_CONTRASTS,
    scoring.segment_histograms: scoring_sql.SEGMENT_HISTOGRAMS,
    scoring.segment_state_counts: scoring_sql.SEGMENT_STATES,
    scoring.segment_box_stats: scoring_sql.SEGMENT_BOX_PLOTS,
    scoring.segment_bivariate: scoring_sql.SEGMENT_GRIDS,
    backtest.backtest_schedule: backtest_sql.SCHEDULE,
    backtest.rfms_snapshots: backtest_sql.SNAPSHOTS,
    backtest.segment_stability: backtest_sql.STABILITY,
    backtest.segment_migration: backtest_sql.MIGRATION,
    backtest.segment_repurchase: backtest_sql.REPURCHASE,
    backtest.feature_drift: backtest_sql.FEATURE_DRIFT,
    maintenance.upsert_customer_rfms: maintenance_sql.WEEKLY_RFMS,
    updates.refresh_segments: updates_sql.REFRESHED_SEGMENTS,
}
