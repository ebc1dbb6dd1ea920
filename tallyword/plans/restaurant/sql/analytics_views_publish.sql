SELECT 'daily_revenue' AS view_name, count(*) AS row_count FROM {{daily_revenue}}
UNION ALL SELECT 'food_cost_summary', count(*) FROM {{food_cost_summary}}
UNION ALL SELECT 'top_items', count(*) FROM {{top_items}}
UNION ALL SELECT 'slow_moving_items', count(*) FROM {{slow_moving_items}}
UNION ALL SELECT 'peak_hours', count(*) FROM {{peak_hours}}
UNION ALL SELECT 'day_of_week_performance', count(*) FROM {{day_of_week_performance}}
UNION ALL SELECT 'labor_analysis', count(*) FROM {{labor_analysis}}
UNION ALL SELECT 'prime_cost', count(*) FROM {{prime_cost}}
UNION ALL SELECT 'order_type_mix', count(*) FROM {{order_type_mix}}
UNION ALL SELECT 'customer_frequency', count(*) FROM {{customer_frequency}}
UNION ALL SELECT 'location_performance', count(*) FROM {{location_performance}}
UNION ALL SELECT 'monthly_trends', count(*) FROM {{monthly_trends}}
UNION ALL SELECT 'same_store_sales_growth', count(*) FROM {{same_store_sales_growth}}
UNION ALL SELECT 'category_performance', count(*) FROM {{category_performance}}
UNION ALL SELECT 'payment_methods', count(*) FROM {{payment_methods}}
UNION ALL SELECT 'review_summary', count(*) FROM {{review_summary}}
UNION ALL SELECT 'table_turnover', count(*) FROM {{table_turnover}}
UNION ALL SELECT 'cancelled_orders', count(*) FROM {{cancelled_orders}}
UNION ALL SELECT 'inventory_costs', count(*) FROM {{inventory_costs}}
UNION ALL SELECT 'executive_dashboard', count(*) FROM {{executive_dashboard}}
