-- Distinct answered (category, brand, property) per project with the category filled from the project.
SELECT a.project_id, coalesce(a.category_id, p.category_id) AS category_id, a.brand_id, o.property_sys_name,
       bool_and(a.category_id IS NULL) AS category_filled
FROM survey_answers a LEFT JOIN survey_projects p USING (project_id) JOIN survey_options o USING (property_option_id)
WHERE a.brand_id IS NOT NULL
GROUP BY a.project_id, coalesce(a.category_id, p.category_id), a.brand_id, o.property_sys_name
