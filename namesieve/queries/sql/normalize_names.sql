SELECT *, SCREENABLE(name_key) AS screenable
FROM (SELECT request_id, name, KEY(name) AS name_key FROM lookup_requests)
