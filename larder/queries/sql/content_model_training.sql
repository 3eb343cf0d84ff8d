WITH $content_model,
$nutrition_vectors,
blocks AS (
    SELECT code, 'term:' || term AS feature, weight AS x FROM weights
    UNION ALL
    SELECT code, 'nutrient:' || name, unit FROM units
    UNION ALL
    SELECT code, name || '=' || coalesce(label, 'unknown'), 1
    FROM catalog UNPIVOT INCLUDE NULLS (label FOR name IN (nutriscore_grade, ecoscore_grade, nova_group,
           primary_country))
    WHERE usable
    UNION ALL
    SELECT code, 'contains_' || name, 1
    FROM catalog, unnest($flagged_allergens) AS flags (name)
    WHERE usable AND contains(filtered, name)
)
SELECT code, feature, x / sqrt(sum(x * x) OVER (PARTITION BY code)) AS weight FROM blocks WHERE x <> 0
