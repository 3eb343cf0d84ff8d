-- Orders every other product for each seed by the cosine of its `features`.
lengths AS (SELECT code, sqrt(sum(weight * weight)) AS length FROM features GROUP BY code HAVING length > 0),
unit AS (SELECT code, feature, weight / length AS weight FROM features JOIN lengths USING (code)),
seed_unit AS MATERIALIZED (SELECT * FROM unit SEMI JOIN seeds USING (code)),
cosines AS MATERIALIZED (
    SELECT s.code AS seed_code, p.code, sum(s.weight * p.weight) AS cosine
    FROM seed_unit s JOIN unit p USING (feature)
    GROUP BY ALL
),
nearest AS (
    SELECT s.code AS seed_code, p.code, p.product_name, p.nutriscore_grade, p.letter, s.letter AS seed_letter,
           coalesce(cosine, 0) AS similarity,
           row_number() OVER (PARTITION BY s.code ORDER BY round(coalesce(cosine, 0), 9) DESC, p.code)::INT AS place
    FROM seeds s JOIN catalog p ON p.code <> s.code
    LEFT JOIN cosines c ON c.seed_code = s.code AND c.code = p.code
)
