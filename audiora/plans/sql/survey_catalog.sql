-- Projects with wave and category and the properties answered in each, with respondent counts.
SELECT p.project_id, p.project_name, p.wave_name, p.dt_begin, p.category_id, o.property_sys_name, count(DISTINCT a.resp_id) AS respondents
FROM survey_projects p JOIN survey_answers a USING (project_id) JOIN survey_options o USING (property_option_id)
GROUP BY ALL
