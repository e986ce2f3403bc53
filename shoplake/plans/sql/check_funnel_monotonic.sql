-- Sessions that reached a funnel stage without the stage before it.
SELECT session_id, reached_page_view, reached_product_view, reached_add_to_cart, reached_checkout, reached_purchase
FROM session_funnel
WHERE (reached_purchase AND NOT reached_checkout) OR (reached_checkout AND NOT reached_add_to_cart)
   OR (reached_add_to_cart AND NOT reached_product_view)
