WITH codes AS (
    SELECT stock_code, min(description) AS wording
    FROM {{strict_clean_lines}}
    WHERE stock_code IS NOT NULL
    GROUP BY stock_code
), keywords(precedence, category, pattern) AS (
    -- The strict load's category keywords.
    VALUES (1, 'STORAGE', 'BAG|BASKET|BOX'),
           (2, 'LIGHTING', 'LIGHT|LAMP|CANDLE|LANTERN'),
           (3, 'KITCHEN', 'MUG|CUP|BOWL|PLATE|JUG|TEAPOT|BOTTLE'),
           (4, 'GIFT & STATIONERY', 'CARD|WRAP|GIFT|RIBBON|TAG'),
           (5, 'SEASONAL', 'CHRISTMAS|EASTER|VALENTINE|HALLOWEEN'),
           (6, 'HOME DECOR', 'HEART|SIGN|FRAME|CLOCK|HOOK|DECORATION'),
           (7, 'KIDS & TOYS', 'BABY|CHILD|KIDS|TOY|GAME'),
           (8, 'GARDEN', 'GARDEN|PLANT|FLOWER')
), flagged AS (
    -- The strict load's service codes.
    SELECT *, stock_code IN ('POST', 'DOT', 'M', 'MANUAL', 'BANK CHARGES', 'C2', 'CRUK', 'PADS', 'AMAZONFEE', 'ADJUST',
                             'ADJUST2', 'D', 'S', 'B') AS service,
           (SELECT arg_min(category, precedence) FROM keywords WHERE regexp_matches(wording, pattern, 'i')) AS matched
    FROM codes
)
SELECT row_number() OVER (ORDER BY wording IS NULL, stock_code) AS product_key, stock_code,
       coalesce(wording, '') AS description,
       if(service AND wording IS NOT NULL, 'SERVICE', coalesce(matched, 'OTHER')) AS category,
       service::INT AS is_service
FROM flagged
