-- The analytics views as lasting catalog objects, in Spark SQL. Each statement may use those before it.
-- They give the same rows as the functions in `kpi`. Names after a dollar sign are filled in at creation.

-- Cutting the quotient off after the third place keeps it from being rounded twice.
CREATE OR REPLACE FUNCTION analytics.rounded_ratio(dividend DECIMAL(38,2), divisor DECIMAL(38,2))
RETURNS DECIMAL(38,2)
RETURN round((1000 * dividend DIV nullif(divisor, 0)) * 0.001, 2);

-- Whether a row is dated `first` or later. Its month lets Spark skip partitions; a row without one is still found.
CREATE OR REPLACE FUNCTION analytics.is_since(dated DATE, stored_month INT, first DATE)
RETURNS BOOLEAN
RETURN dated >= first AND (stored_month IS NULL OR stored_month >= 100 * year(first) + month(first));

CREATE OR REPLACE VIEW analytics.daily_revenue AS
SELECT location_id, order_date AS transaction_date, count(DISTINCT order_id) AS num_orders,
    sum(total_amount)::DECIMAL(38,2) AS daily_revenue,
    try_divide(double(sum(total_amount)), count(total_amount)) AS avg_order_value,
    sum(tip_amount)::DECIMAL(38,2) AS total_tips,
    sum(discount_amount)::DECIMAL(38,2) AS total_discounts
FROM raw_data.orders
WHERE status = 'Completed'
GROUP BY location_id, order_date;

CREATE OR REPLACE VIEW analytics.food_cost_summary AS
SELECT *, analytics.rounded_ratio(100 * total_cogs, total_revenue) AS food_cost_percentage FROM ($totals_of_all_time);

CREATE OR REPLACE VIEW analytics.top_items AS
SELECT item_name, category_id, category_name, sum(units) AS total_sold, sum(revenue) AS total_revenue,
    sum(cogs) AS total_cost, sum(revenue) - sum(cogs) AS gross_profit,
    try_divide(double(sum(prices)), sum(priced_lines)) AS avg_price, count(DISTINCT order_id) AS num_orders
FROM ($sales_of_one_month) LEFT JOIN raw_data.categories USING (category_id)
GROUP BY item_name, category_id, category_name
ORDER BY total_revenue DESC, item_name, category_id;

CREATE OR REPLACE VIEW analytics.slow_moving_items AS
SELECT item_name, category_id, category_name, sum(units) AS total_sold, sum(revenue) AS total_revenue,
    count(DISTINCT order_id) AS num_orders, datediff(max(last_date), min(first_date)) AS days_active
FROM ($sales_of_three_months) LEFT JOIN raw_data.categories USING (category_id)
GROUP BY item_name, category_id, category_name
HAVING total_sold < 10
ORDER BY total_sold, item_name, category_id;

CREATE OR REPLACE VIEW analytics.category_performance AS
WITH totals AS (
    SELECT category_name, category_id, count(DISTINCT order_id) AS orders_with_category, sum(units) AS total_items_sold,
        sum(revenue) AS total_revenue, sum(cogs) AS total_cost, sum(revenue) - sum(cogs) AS gross_profit
    FROM ($sales_of_one_month) JOIN raw_data.categories USING (category_id)
    GROUP BY category_name, category_id
)
SELECT *, analytics.rounded_ratio(100 * gross_profit, total_revenue) AS profit_margin_percentage
FROM totals
ORDER BY total_revenue DESC, category_id;

CREATE OR REPLACE VIEW analytics.peak_hours AS
SELECT int(order_time / 3600) AS hour_of_day, location_id, count(*) AS order_count,
    sum(total_amount)::DECIMAL(38,2) AS hourly_revenue,
    try_divide(double(sum(total_amount)), count(total_amount)) AS avg_order_value
FROM raw_data.orders
WHERE status = 'Completed' AND analytics.is_since(order_date, order_month, $as_of - 30)
GROUP BY ALL
ORDER BY hour_of_day NULLS LAST, location_id;

CREATE OR REPLACE VIEW analytics.day_of_week_performance AS
SELECT dayofweek(order_date) - 1 AS day_of_week, date_format(order_date, 'EEEE') AS day_name, location_id,
    count(*) AS order_count, sum(total_amount)::DECIMAL(38,2) AS total_revenue,
    try_divide(double(sum(total_amount)), count(total_amount)) AS avg_order_value
FROM raw_data.orders
WHERE status = 'Completed' AND analytics.is_since(order_date, order_month, $as_of - 90)
GROUP BY ALL
ORDER BY day_of_week, location_id;

CREATE OR REPLACE VIEW analytics.labor_analysis AS
WITH labor AS (
    SELECT shift_date AS transaction_date, location_id, sum(labor_cost)::DECIMAL(38,2) AS total_labor_cost,
        sum(hours_worked)::DECIMAL(38,2) AS total_hours_worked, count(DISTINCT employee_id) AS employees_scheduled
    FROM raw_data.employee_schedules
    GROUP BY shift_date, location_id
)
SELECT transaction_date AS date, location_id, total_labor_cost, total_hours_worked,
    coalesce(sales.daily_revenue, 0) AS daily_revenue,
    if(sales.daily_revenue > 0, analytics.rounded_ratio(100 * total_labor_cost, sales.daily_revenue), 0)
        AS labor_cost_percentage,
    employees_scheduled
FROM labor LEFT JOIN analytics.daily_revenue AS sales USING (transaction_date, location_id);

CREATE OR REPLACE VIEW analytics.prime_cost AS
WITH labor AS (
    SELECT location_id, trunc(shift_date, 'month') AS month, sum(labor_cost)::DECIMAL(38,2) AS labor_cost
    FROM raw_data.employee_schedules
    GROUP BY ALL
)
SELECT location_id, month, total_revenue, total_cogs AS food_cost, food_cost_percentage, labor_cost,
    analytics.rounded_ratio(100 * labor_cost, total_revenue) AS labor_cost_percentage,
    total_cogs + labor_cost AS prime_cost,
    analytics.rounded_ratio(100 * (total_cogs + labor_cost), total_revenue) AS prime_cost_percentage
FROM analytics.food_cost_summary LEFT JOIN labor USING (location_id, month);

CREATE OR REPLACE VIEW analytics.order_type_mix AS
WITH totals AS (
    SELECT location_id, order_type, count(*) AS order_count, sum(total_amount)::DECIMAL(38,2) AS total_revenue,
        count(total_amount) AS amounts, sum(count(*)) OVER (PARTITION BY location_id) AS all_orders
    FROM raw_data.orders
    WHERE status = 'Completed' AND analytics.is_since(order_date, order_month, add_months($as_of, -1))
    GROUP BY location_id, order_type
)
SELECT location_id, order_type, order_count, total_revenue,
    analytics.rounded_ratio(total_revenue, amounts) AS avg_order_value,
    analytics.rounded_ratio(100 * order_count, all_orders) AS percentage_of_orders
FROM totals;

CREATE OR REPLACE VIEW analytics.customer_frequency AS
SELECT customer_phone, location_id, count(*) AS visit_count, sum(total_amount)::DECIMAL(38,2) AS lifetime_value,
    try_divide(double(sum(total_amount)), count(total_amount)) AS avg_order_value,
    min(order_date) AS first_visit, max(order_date) AS last_visit,
    datediff(max(order_date), min(order_date)) AS customer_lifespan_days
FROM raw_data.orders
WHERE status = 'Completed' AND customer_phone IS NOT NULL
GROUP BY customer_phone, location_id
HAVING visit_count > 1
ORDER BY lifetime_value DESC, customer_phone, location_id;

CREATE OR REPLACE VIEW analytics.location_performance AS
WITH totals AS (
    SELECT location_id, count(DISTINCT order_id) AS total_orders, sum(total_amount)::DECIMAL(38,2) AS total_revenue,
        try_divide(double(sum(total_amount)), count(total_amount)) AS avg_order_value,
        try_divide(double(sum(total_amount)), count(DISTINCT order_date)) AS avg_daily_revenue,
        count(DISTINCT customer_phone) AS unique_customers
    FROM raw_data.orders
    WHERE status = 'Completed' AND analytics.is_since(order_date, order_month, add_months($as_of, -1))
    GROUP BY location_id
)
SELECT location_id, location_name, city, state, total_orders, total_revenue, avg_order_value, avg_daily_revenue,
    unique_customers, datediff($as_of, opened_date) AS days_open
FROM raw_data.locations JOIN totals USING (location_id);

CREATE OR REPLACE VIEW analytics.monthly_trends AS
SELECT location_id, trunc(order_date, 'month') AS month, count(DISTINCT order_id) AS total_orders,
    sum(total_amount)::DECIMAL(38,2) AS total_revenue,
    try_divide(double(sum(total_amount)), count(total_amount)) AS avg_order_value,
    try_divide(double(sum(total_amount)), bit_count(bit_or(shiftleft(1L, day(order_date))))) AS avg_daily_revenue
FROM raw_data.orders
WHERE status = 'Completed'
GROUP BY ALL
ORDER BY location_id NULLS LAST, month NULLS LAST;

CREATE OR REPLACE VIEW analytics.same_store_sales_growth AS
SELECT this.location_id, this.month, this.total_revenue AS current_revenue,
    prior.total_revenue AS previous_month_revenue,
    analytics.rounded_ratio(100 * (this.total_revenue - prior.total_revenue), prior.total_revenue)
        AS mom_growth_percentage,
    this.total_orders AS current_orders, prior.total_orders AS previous_orders
FROM analytics.monthly_trends AS this
LEFT JOIN analytics.monthly_trends AS prior
    ON prior.location_id = this.location_id AND add_months(prior.month, 1) = this.month
ORDER BY location_id NULLS LAST, month DESC;

CREATE OR REPLACE VIEW analytics.payment_methods AS
WITH totals AS (
    SELECT payment_type_id, payment_type_name, count(*) AS transaction_count,
        sum(total_amount)::DECIMAL(38,2) AS total_amount,
        try_divide(double(sum(total_amount)), count(total_amount)) AS avg_transaction_value
    FROM raw_data.orders JOIN raw_data.payment_types USING (payment_type_id)
    WHERE status = 'Completed' AND analytics.is_since(order_date, order_month, add_months($as_of, -1))
    GROUP BY payment_type_id, payment_type_name
)
SELECT * EXCEPT (all_transactions),
    analytics.rounded_ratio(100 * transaction_count, all_transactions) AS percentage_of_transactions
FROM (SELECT *, sum(transaction_count) OVER () AS all_transactions FROM totals);

CREATE OR REPLACE VIEW analytics.review_summary AS
WITH totals AS (
    SELECT location_id, count(*) AS total_reviews, try_divide(double(sum(rating)), count(rating)) AS avg_rating,
        count_if(sentiment = 'Positive') AS positive_reviews, count_if(sentiment = 'Negative') AS negative_reviews,
        count_if(sentiment = 'Neutral') AS neutral_reviews
    FROM raw_data.customer_reviews
    WHERE analytics.is_since(review_date, review_month, add_months($as_of, -3))
    GROUP BY location_id
)
SELECT location_id, location_name, total_reviews, avg_rating, positive_reviews, negative_reviews, neutral_reviews,
    analytics.rounded_ratio(100 * positive_reviews, total_reviews) AS positive_percentage
FROM raw_data.locations JOIN totals USING (location_id);

CREATE OR REPLACE VIEW analytics.table_turnover AS
SELECT location_id, table_number, order_date AS date, count(*) AS times_used,
    try_divide(double(sum(total_amount)), count(total_amount)) AS avg_revenue_per_use
FROM raw_data.orders
WHERE status = 'Completed' AND order_type = 'Dine-in' AND table_number IS NOT NULL
    AND analytics.is_since(order_date, order_month, $as_of - 30)
GROUP BY location_id, table_number, order_date;

CREATE OR REPLACE VIEW analytics.cancelled_orders AS
WITH totals AS (
    SELECT location_id, trunc(order_date, 'month') AS month, count(*) AS all_orders,
        count_if(status IN ('Cancelled', 'Refunded')) AS cancelled_count,
        sum(if(status IN ('Cancelled', 'Refunded'), total_amount, NULL))::DECIMAL(38,2) AS potential_revenue_lost
    FROM raw_data.orders
    GROUP BY ALL
)
SELECT location_id, month, cancelled_count, potential_revenue_lost,
    if(location_id IS NULL OR month IS NULL, NULL, analytics.rounded_ratio(100 * cancelled_count, all_orders))
        AS cancellation_rate
FROM totals
WHERE cancelled_count > 0;

CREATE OR REPLACE VIEW analytics.inventory_costs AS
SELECT location_id, trunc(transaction_date, 'month') AS month, category AS inventory_category,
    sum(total_cost)::DECIMAL(38,2) AS total_cost, sum(quantity)::DECIMAL(38,2) AS total_quantity,
    try_divide(double(sum(bought.unit_cost)), count(bought.unit_cost)) AS avg_unit_cost
FROM raw_data.inventory_transactions AS bought JOIN raw_data.inventory_items USING (inventory_item_id)
WHERE transaction_type = 'Purchase'
GROUP BY ALL;

CREATE OR REPLACE VIEW analytics.executive_dashboard AS
WITH sales AS (
    SELECT location_id, sum(total_amount)::DECIMAL(38,2) AS revenue, count(DISTINCT order_id) AS orders,
        try_divide(double(sum(total_amount)), count(total_amount)) AS mean_order,
        count(DISTINCT customer_phone) AS customers
    FROM raw_data.orders
    WHERE status = 'Completed' AND analytics.is_since(order_date, order_month, trunc($as_of, 'month'))
    GROUP BY location_id
), daily_sales AS (
    SELECT location_id, order_date AS shift_date, sum(total_amount) AS takings
    FROM raw_data.orders
    WHERE status = 'Completed' AND analytics.is_since(order_date, order_month, trunc($as_of, 'month'))
    GROUP BY location_id, order_date
), daily_wages AS (
    SELECT location_id, shift_date, sum(labor_cost) AS wages
    FROM raw_data.employee_schedules
    WHERE analytics.is_since(shift_date, shift_month, trunc($as_of, 'month'))
    GROUP BY location_id, shift_date
), days AS (
    SELECT *, if(takings > 0, analytics.rounded_ratio(100 * wages, takings), 0) AS share
    FROM daily_wages LEFT JOIN daily_sales USING (location_id, shift_date)
), labor AS (
    SELECT location_id, try_divide(double(sum(share)), count(share)) AS mean_share,
        sum(if(shift_date <= last_day($as_of), wages, NULL)) AS wages_of_month
    FROM days
    GROUP BY location_id
)
SELECT location_id, locations.location_name, city, coalesce(revenue, 0) AS mtd_revenue,
    coalesce(orders, 0) AS mtd_orders, coalesce(mean_order, 0) AS avg_order_value,
    coalesce(analytics.rounded_ratio(100 * total_cogs, total_revenue), 0) AS food_cost_pct,
    coalesce(mean_share, 0) AS labor_cost_pct,
    coalesce(analytics.rounded_ratio(100 * (total_cogs + wages_of_month), total_revenue), 0) AS prime_cost_pct,
    coalesce(customers, 0) AS unique_customers,
    coalesce(avg_rating, 0) AS avg_rating, coalesce(positive_percentage, 0) AS positive_review_pct,
    datediff($as_of, opened_date) AS days_open
FROM raw_data.locations
LEFT JOIN sales USING (location_id)
LEFT JOIN ($totals_of_this_month) AS costs USING (location_id)
LEFT JOIN labor USING (location_id)
LEFT JOIN analytics.review_summary USING (location_id)
WHERE is_active;
