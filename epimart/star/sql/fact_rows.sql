-- uses: fact_adult, fact_child
FROM fact_adult UNION ALL FROM fact_child
