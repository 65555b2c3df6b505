SELECT target_id,
    CASE WHEN regexp_full_match(
            target_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST(target_text AS DOUBLE))
        THEN TRY_CAST(target_text AS DOUBLE) END AS num_value,
    CASE WHEN num_value IS NULL THEN target_text END AS text_value
FROM monthly_targets
