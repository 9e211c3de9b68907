-- uses: normalize_names, entity_risk
SELECT request_id, name,
       coalesce(typed.risk_score, 0) AS risk_score,
       coalesce(keyed.risk_score, 0) AS normalized_score
FROM normalize_names
LEFT JOIN entity_risk typed ON typed.entity_norm = lower(STRIP(name))
LEFT JOIN entity_risk keyed ON keyed.entity_norm = name_key
