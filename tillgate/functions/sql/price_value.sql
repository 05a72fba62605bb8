CASE WHEN regexp_full_match(price, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
          AND isfinite(TRY_CAST(trim(price) AS DOUBLE))
     THEN TRY_CAST(trim(price) AS DOUBLE) END
