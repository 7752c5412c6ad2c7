SELECT count(*) FILTER (WHERE column1 IS NOT NULL) - count(DISTINCT column1) AS duplicate_source_names,
       count(*) FILTER (WHERE column2 IS NOT NULL) - count(DISTINCT column2) AS duplicate_english_names
FROM category_translation
