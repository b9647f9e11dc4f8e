SELECT *, language_have_worked_with ILIKE '%python%' AS uses_python FROM survey_results_public
