SELECT count(DISTINCT remote_work) AS categories FROM survey_results_public
