SELECT count(DISTINCT response_id) AS respondents FROM survey_results_public
