-- A relation named wordings, classified by the shop's standard service codes and category keywords.
SELECT *,
       (length(stock_code) <= 3 AND NOT regexp_matches(stock_code, '\p{Nd}')
        OR stock_code IN ('POST', 'MANUAL', 'BANK CHARGES', 'C2', 'CRUK', 'PADS', 'AMAZONFEE', 'ADJUST', 'ADJUST2',
                          'GIFT', 'TEST001', 'TEST002'))::INT AS is_service,
       -- With every gap between words made a space, a space marks a Unicode word boundary.
       ' ' || regexp_replace(upper(description), '[^\pL\pM\p{Nd}\p{Pc}]', ' ', 'g') || ' ' AS words,
       CASE WHEN is_service = 1 THEN 'SERVICE'
            WHEN regexp_matches(words, 'BAG|BASKET|BOX') THEN 'STORAGE'
            WHEN regexp_matches(words, 'LIGHT|LAMP|CANDLE|LANTERN') THEN 'LIGHTING'
            WHEN regexp_matches(words, 'MUG|CUP|BOWL|PLATE|JUG|TEAPOT|BOTTLE|CUTLERY') THEN 'KITCHEN'
            WHEN regexp_matches(words, 'CARD|WRAP|GIFT|RIBBON| TAG |NOTEBOOK|PEN ') THEN 'GIFT & STATIONERY'
            WHEN regexp_matches(words, 'CHRISTMAS|EASTER|VALENTINE|HALLOWEEN|ADVENT') THEN 'SEASONAL'
            WHEN regexp_matches(words, 'HEART|SIGN|FRAME|CLOCK|HOOK|DECORATION|CUSHION|CANDLEHOLDER') THEN 'HOME DECOR'
            WHEN regexp_matches(words, 'BABY|CHILD|KIDS| TOY |GAME|DOLL|PLAYHOUSE') THEN 'KIDS & TOYS'
            WHEN regexp_matches(words, 'GARDEN|PLANT|FLOWER|GREENHOUSE') THEN 'GARDEN'
            ELSE 'OTHER' END AS category
FROM wordings
