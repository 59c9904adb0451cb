-- Responses whose product is not exactly a catalog name, with the catalog name it probably meant.
SELECT r.response_id, r.product, r.run_date, c2.product AS suggested
FROM responses r
LEFT JOIN product_catalog c ON c.product = r.product
LEFT JOIN product_catalog c2 ON c2.product = lower(trim(r.product, ' 	
'))
WHERE c.product IS NULL
