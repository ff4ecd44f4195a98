-- Compared by code point, since levenshtein() counts bytes.
WITH fed AS (
    SELECT DISTINCT lower(rtrim(product_id_1c, ' ')) AS feed_key
    FROM stock_lines WHERE feed_key <> ''
), products AS (
    SELECT product_id, lower(rtrim(id_1c, ' ')) AS catalog_key
    FROM shop_product WHERE catalog_key <> ''
), lone_fed AS (
    SELECT *, left(feed_key, cut) || substr(feed_key, cut + 2) AS rest
    FROM (SELECT *, unnest(range(length(feed_key))) AS cut
          FROM fed WHERE feed_key NOT IN (SELECT catalog_key FROM products))
), lone_products AS (
    SELECT *, left(catalog_key, cut) || substr(catalog_key, cut + 2) AS rest
    FROM (SELECT *, unnest(range(length(catalog_key))) AS cut
          FROM products WHERE catalog_key NOT IN (SELECT feed_key FROM fed))
)
SELECT feed_key, product_id, catalog_key FROM lone_fed JOIN lone_products USING (cut, rest)
UNION
SELECT feed_key, product_id, catalog_key FROM lone_fed f JOIN lone_products ON f.rest = catalog_key
UNION
SELECT feed_key, product_id, catalog_key FROM lone_fed JOIN lone_products p ON p.rest = feed_key
