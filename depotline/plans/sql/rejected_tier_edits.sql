SELECT edit_id, body FROM tier_edits
WHERE NOT coalesce(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                        THEN list_contains(json_keys(body), 'customer_tier') END, false)
