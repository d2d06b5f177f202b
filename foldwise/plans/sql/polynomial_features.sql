SELECT sample_id,
       x || flatten([[x[i] * x[j] FOR j IN range(i, 13)] FOR i IN range(1, 13)])
         || flatten([flatten([[x[i] * x[j] * x[k] FOR k IN range(j, 13)] FOR j IN range(i, 13)]) FOR i IN range(1, 13)])
           AS monomials,
       x || flatten([[x[i] * x[j] FOR j IN range(i + 1, 13)] FOR i IN range(1, 13)]) AS interactions
FROM labelled_vectors WHERE len([v FOR v IN x IF isfinite(v)]) = 12
