"""Descriptions published with the marts. A column means the same in every mart that has it."""

TABLES = {
    "dim_customers": "One row per customer with what they have bought so far.",
    "dim_products": "One row per product with its categories and what it has sold so far.",
    "dim_dates": "One row per day of the years that orders cover.",
    "dim_customers_rfm": "Recency, frequency and monetary scores per buying customer; 1 is best.",
    "fct_orders": "One row per order of any status.",
    "fct_order_items": "One row per order line whose order is known.",
    "fct_revenue_daily": "Completed orders per day and sales channel, in mixed currencies.",
    "revenue_daily_usd": "Completed orders per day and sales channel, converted to USD.",
    "fct_margin_by_category": "Completed order lines per day and parent category.",
    "fct_payments_summary": "Payment attempts per day and method.",
    "fct_customer_cohorts": "Completed orders by month of the customer's first order and months since then.",
    "fct_funnel_daily": "Web sessions per day, source and device, and how far they got.",
    "fct_channel_attribution": "Completed orders per day and the campaign of the session that bought them.",
}

COLUMNS = {
    "acquisition_channel": "Marketing channel that won the customer",
    "active_customers": "Customers of the cohort who ordered in that month",
    "add_to_carts": "Sessions that put something into the cart",
    "atc_rate": "Sessions with a cart per session with a product view",
    "attempt_count": "Payment attempts of any outcome",
    "attributed_margin": "Margin of the orders credited to the campaign",
    "attributed_revenue": "Revenue of the orders credited to the campaign",
    "average_order_value": "Revenue per order",
    "capture_rate": "Captured attempts per attempt",
    "captured_amount": "Money received",
    "category_name": "The product's own category",
    "checkout_rate": "Sessions that began checkout per session with a cart",
    "checkouts": "Sessions that began checkout",
    "cohort_month": "Month of the customer's first completed order",
    "cohort_revenue": "Revenue of the cohort in that month",
    "currency": "Currency code as landed",
    "customer_order_type": "'new' on the day of the customer's first completed order, else 'repeat'",
    "customer_segment": "How recently the customer ordered",
    "discount_amount": "Discount on the whole order",
    "frequency": "Completed orders",
    "gross_margin": "Revenue of the lines less their cost",
    "gross_revenue": "Order totals, discount, shipping and tax included",
    "gross_revenue_usd": "Order totals in USD at the rate in force on the order's date",
    "is_completed": "Whether the order counts as revenue",
    "last_sold_at": "Latest completed order that held the product",
    "lifetime_margin": "Margin of all completed orders",
    "lifetime_orders": "Number of completed orders",
    "lifetime_revenue": "Revenue of all completed orders",
    "margin_pct": "Margin as a share of revenue",
    "monetary": "Revenue of all completed orders",
    "months_since_first_order": "Calendar months since the cohort month",
    "net_item_revenue": "Revenue of the lines alone",
    "orders_count": "Number of completed orders",
    "parent_category_name": "Category above the product's own, or that one if it is at the top",
    "pdp_rate": "Sessions with a product view per session",
    "product_velocity": "How recently the product sold",
    "purchase_rate": "Sessions that bought per session that began checkout",
    "recency_days": "Days since the last completed order",
    "refunded_amount": "Money given back",
    "rfm_score": "The three scores as one number, recency first",
    "rfm_segment": "Segment by the three scores",
    "session_to_purchase_rate": "Sessions that bought per session",
    "transit_days": "Mean days from dispatch to delivery over the order's parcels",
    "unconverted_orders": "Orders left out because their rate is missing or ambiguous",
    "unique_customers": "Different customers among the orders",
    "units_sold": "Pieces sold",
    "utm_campaign": "Campaign of the web session",
    "utm_medium": "Medium of the web session",
    "utm_source": "Traffic source of the web session",
}
