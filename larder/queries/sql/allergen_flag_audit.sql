WITH $catalog,
outcomes AS (
    SELECT allergen, contains(filtered, allergen) AS flag,
           coalesce(verdict IN ('1', '1.0', 'true', 'True', 'yes', 'Yes'), false) AS positive
    FROM allergen_checks JOIN catalog USING (code) WHERE list_contains($flagged_allergens, allergen)
)
SELECT allergen, count(*) FILTER (flag AND positive) AS true_positives,
       count(*) FILTER (flag AND NOT positive) AS false_positives,
       count(*) FILTER (NOT flag AND positive) AS false_negatives,
       count(*) FILTER (NOT flag AND NOT positive) AS true_negatives, avg((flag = positive)::INT) AS accuracy
FROM outcomes GROUP BY allergen
