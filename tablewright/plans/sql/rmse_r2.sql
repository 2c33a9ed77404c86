SELECT split, n, rmse, if(baseline_sse > 0, 1 - sse / baseline_sse, (sse = 0)::DOUBLE) AS r2
FROM $error_report
