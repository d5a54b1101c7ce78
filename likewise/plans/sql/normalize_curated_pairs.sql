SELECT DISTINCT least(item_a, item_b) AS id_a, greatest(item_a, item_b) AS id_b
FROM curated_pairs WHERE item_a <> item_b
