SELECT * FROM survey_results_public
WHERE response_id IS NOT NULL AND NOT isnan(work_exp) AND remote_work IS NOT NULL
          AND language_have_worked_with IS NOT NULL AND learn_code_online IS NOT NULL
          AND country IS NOT NULL AND NOT isnan(converted_comp_yearly) AND ed_level IS NOT NULL
