SELECT * FROM loaded_tier_rows
