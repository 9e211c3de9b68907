-- uses: usable_items
SELECT gkgrecordid, d, url, source_name, entity_type, entity_raw, entity_norm
FROM usable_items
WHERE d >= DATE '2025-07-02'
