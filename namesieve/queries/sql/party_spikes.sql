-- uses: daily_party_hits
SELECT today.sanction_id, today.d, today.hits, coalesce(sum(earlier.hits), 0) / 7 AS baseline
FROM daily_party_hits today
LEFT JOIN daily_party_hits earlier
    ON earlier.sanction_id = today.sanction_id AND earlier.d BETWEEN today.d - 7 AND today.d - 1
WHERE today.d BETWEEN DATE '2025-07-09' AND DATE '2025-09-30' AND today.hits >= 5
GROUP BY today.sanction_id, today.d, today.hits
HAVING today.hits > 2 * baseline
