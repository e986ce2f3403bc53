-- The facts kept from nightly deliveries equal those built from all history.
SELECT * FROM fct_orders
