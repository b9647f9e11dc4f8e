WITH
gaps AS (
    SELECT country, list_distinct([
        IF(response_id IS NULL, 'response_id', NULL),
        IF(work_exp IS NULL OR isnan(work_exp), 'work_exp', NULL),
        IF(remote_work IS NULL, 'remote_work', NULL),
        IF(language_have_worked_with IS NULL, 'language_have_worked_with', NULL),
        IF(learn_code_online IS NULL, 'learn_code_online', NULL),
        IF(country IS NULL, 'country', NULL),
        IF(coalesce(isnan(converted_comp_yearly), true), 'converted_comp_yearly', NULL),
        IF(ed_level IS NULL, 'ed_level', NULL)
    ]) AS skipped
    FROM survey_results_public
),
required AS (SELECT coalesce(list(qname), []) AS names FROM survey_results_schema WHERE is_required)
SELECT country, count(*) AS responses, count(*) FILTER (len(skipped) = 0) AS complete_all,
       count(*) FILTER (NOT list_has_any(skipped, (SELECT names FROM required)))
           AS complete_required
FROM gaps
GROUP BY country
