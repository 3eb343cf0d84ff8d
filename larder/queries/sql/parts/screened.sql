screened AS (
    SELECT *,
           NOT regexp_matches(label_text, 'milk|eggs|meat|fish|chicken|beef|pork|dairy|cheese|butter|cream|whey'
                                          || '|casein|gelatin|honey') AS vegan,
           NOT regexp_matches(label_text, 'meat|fish|chicken|beef|pork|lamb|turkey|bacon|ham|salmon|tuna')
               AS vegetarian,
           NOT regexp_matches(label_text, 'wheat|barley|rye|gluten|flour|bread|pasta') AS gluten_free,
           NOT regexp_matches(label_text, 'milk|dairy|cheese|butter|cream|whey|casein|lactose') AS dairy_free
    FROM catalog
)
