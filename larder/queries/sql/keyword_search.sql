WITH $search_pairs,
scored AS (
    SELECT *,
           list_sum([if(contains(lower(product_name), w), 2, 0) + if(contains(lower(main_category), w), 1.5, 0)
                     + if(contains(lower(brands), w), 1, 0)
                     FOR w IN list_distinct(regexp_extract_all(phrase, $word))])::DOUBLE AS text_score,
           text_score + completeness / 100 AS score
    FROM pairs
    WHERE usable AND phrase IS NOT NULL AND in_country AND grade_no <= worst_grade_no
      AND len([1 FOR x IN excluded IF list_contains($flagged_allergens, x) AND contains(filtered, x)]) = 0
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, code)::INT AS rank,
       code, text_score, score
FROM scored
QUALIFY rank <= coalesce(max_results, 10)
