request_id, max_results,
nullif(lower(trim(country, $white_space)), '') AS country,
nullif(trim(packaging_preference, $white_space), '') AS preference,
trim(min_grade, $white_space) AS min_grade_text,
coalesce(list_position(['a', 'b', 'c', 'd', 'e'], lower(min_grade_text)), 6) AS worst_grade_no,
[lower(trim(x, $white_space)) FOR x IN coalesce(grades, []) IF trim(x, $white_space) <> ''] AS grades,
[lower(trim(x, $white_space)) FOR x IN coalesce(exclude_allergens, []) IF trim(x, $white_space) <> ''] AS excluded
