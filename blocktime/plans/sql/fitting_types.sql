-- The types that the text called field fits, from the narrowest to the widest.
list_filter([
    CASE WHEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS INT) IS NOT NULL
         THEN 'int' END,
    CASE WHEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL
         THEN 'bigint' END,
    CASE WHEN regexp_full_match(field, '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?|NaN')
              AND NOT isinf(try_cast(field AS DOUBLE))
         THEN 'double' END,
    CASE WHEN regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND try_cast(field AS DATE) >= DATE '0001-01-01'
         THEN 'date' END,
    'string'
], lambda kind: kind IS NOT NULL)
