-- uses: list_items
SELECT gkgrecordid, d, url, source_name, entity_type, item_no::INT AS item_no, entity_raw
FROM list_items
WHERE d >= DATE '2025-07-02'
