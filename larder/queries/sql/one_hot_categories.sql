WITH $catalog,
labelled AS (
    SELECT code, unnest([1, 2, 3, 4]) AS field_no,
           unnest(['nutriscore_grade', 'ecoscore_grade', 'nova_group', 'primary_country']) AS field_name,
           coalesce(unnest([nutriscore_grade, ecoscore_grade, nova_group, primary_country]), 'unknown') AS label
    FROM catalog WHERE usable
),
slots AS (
    SELECT field_no, label,
           row_number() OVER (PARTITION BY field_no ORDER BY count(*) DESC, label)::INT - 1 AS label_index,
           row_number() OVER (ORDER BY field_no, count(*) DESC, label)::INT - 1 AS vector_index
    FROM labelled GROUP BY field_no, label
)
SELECT code, field_name, label, label_index, vector_index FROM labelled JOIN slots USING (field_no, label)
