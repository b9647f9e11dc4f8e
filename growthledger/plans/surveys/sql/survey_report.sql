WITH
figures AS (
    SELECT count(DISTINCT response_id) AS respondents,
           (SELECT count(*) FROM survey_results_schema) AS questions,
           count(*) FILTER (
               response_id IS NOT NULL AND NOT isnan(work_exp) AND remote_work IS NOT NULL
                   AND language_have_worked_with IS NOT NULL AND learn_code_online IS NOT NULL
                   AND country IS NOT NULL AND NOT isnan(converted_comp_yearly)
                       AND ed_level IS NOT NULL
           ) AS complete_rows,
           avg(work_exp) FILTER (isfinite(work_exp)) AS work_exp_mean,
           median(work_exp) FILTER (isfinite(work_exp)) AS work_exp_median,
           count(DISTINCT remote_work) AS remote_categories,
           count(*) FILTER (remote_work = 'Remote') AS remote_rows,
           100 * count(*) FILTER (language_have_worked_with ILIKE '%python%')
               / nullif(count(DISTINCT response_id), 0) AS python_percent,
           count(*) FILTER (learn_code_online ILIKE '%online%') AS online_learners
    FROM survey_results_public
),
modes AS (
    SELECT work_exp FROM survey_results_public
    WHERE isfinite(work_exp)
    GROUP BY work_exp
    QUALIFY rank() OVER (ORDER BY count(*) DESC) = 1
)
SELECT metric, 1 AS position, value
FROM (SELECT COLUMNS(*)::DOUBLE FROM figures) UNPIVOT INCLUDE NULLS (value FOR metric IN (*))
UNION ALL
SELECT 'work_exp_mode', row_number() OVER (ORDER BY work_exp), work_exp FROM modes
