-- Pairs of versions of one product or customer whose validity intervals overlap.
WITH p AS (SELECT row_number() OVER () AS rid, product_id AS entity_id, valid_from, valid_to
           FROM snapshot_products_history),
c AS (SELECT row_number() OVER () AS rid, customer_id AS entity_id, valid_from, valid_to
      FROM snapshot_customers_history),
pairs AS (
    SELECT 'products' AS history, a.entity_id, a.valid_from AS first_valid_from, b.valid_from AS second_valid_from,
           a.valid_from = b.valid_from AS same_start
    FROM p a JOIN p b ON a.entity_id = b.entity_id AND a.rid <> b.rid
     AND (a.valid_from < b.valid_from OR (a.valid_from = b.valid_from AND a.rid < b.rid))
     AND greatest(a.valid_from, b.valid_from) < least(coalesce(a.valid_to, TIMESTAMP '9999-12-31'),
                                                       coalesce(b.valid_to, TIMESTAMP '9999-12-31'))
    UNION ALL
    SELECT 'customers', a.entity_id, a.valid_from, b.valid_from, a.valid_from = b.valid_from
    FROM c a JOIN c b ON a.entity_id = b.entity_id AND a.rid <> b.rid
     AND (a.valid_from < b.valid_from OR (a.valid_from = b.valid_from AND a.rid < b.rid))
     AND greatest(a.valid_from, b.valid_from) < least(coalesce(a.valid_to, TIMESTAMP '9999-12-31'),
                                                       coalesce(b.valid_to, TIMESTAMP '9999-12-31')))
SELECT history, entity_id, first_valid_from, second_valid_from FROM pairs
