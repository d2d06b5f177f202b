SELECT DISTINCT case_id,
       if(a1 = 1, 1, 0) AS a1_1, if(a1 = 2, 1, 0) AS a1_2, if(a1 = 3, 1, 0) AS a1_3,
       if(a2 = 1, 1, 0) AS a2_1, if(a2 = 2, 1, 0) AS a2_2, if(a2 = 3, 1, 0) AS a2_3,
       if(a3 = 1, 1, 0) AS a3_1, if(a3 = 2, 1, 0) AS a3_2,
       if(a4 = 1, 1, 0) AS a4_1, if(a4 = 2, 1, 0) AS a4_2, if(a4 = 3, 1, 0) AS a4_3,
       if(a5 = 1, 1, 0) AS a5_1, if(a5 = 2, 1, 0) AS a5_2, if(a5 = 3, 1, 0) AS a5_3, if(a5 = 4, 1, 0) AS a5_4,
       if(a6 = 1, 1, 0) AS a6_1, if(a6 = 2, 1, 0) AS a6_2,
       regexp_full_match(concat_ws(' ', a1, a2, a3, a4, a5, a6), '[1-3] [1-3] [12] [1-3] [1-4] [12]') AS valid
FROM categorical_cases
