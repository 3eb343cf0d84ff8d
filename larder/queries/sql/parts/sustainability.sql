lower(concat_ws(' ', categories, brands, product_name)) AS story,
regexp_matches(story, 'organic|bio|natural') AS is_organic,
len([1 FOR tag IN markets IF regexp_matches(tag, 'en:(france|germany|spain|italy|belgium|netherlands|portugal)')]) > 0
    AS is_local,
6 * (6 - grade_no) + if(is_organic, 15, 0) + if(regexp_matches(story, 'eco|sustainable|green|plant-based|vegan'), 10, 0)
    + if(regexp_matches(story, 'fresh|raw|whole|unprocessed'), 15, if(grade_no <= 2, 8, 0)) AS own_points,
coalesce(grade_no <= 2 OR regexp_matches(lower(categories), 'organic|plant-based|eco|bio')
         OR regexp_matches(lower(brands), 'organic|eco|bio|natural'), false) AS is_sustainable
