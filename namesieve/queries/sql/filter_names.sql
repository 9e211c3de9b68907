-- uses: normalize_names
SELECT request_id, name, name_key FROM normalize_names WHERE screenable
