SELECT response_id, pay AS converted_comp_yearly, ed_level
FROM (
    SELECT *, IF(isnan(converted_comp_yearly), NULL, converted_comp_yearly) AS pay
    FROM survey_results_public
)
ORDER BY pay DESC NULLS LAST, response_id NULLS LAST, ed_level NULLS LAST
