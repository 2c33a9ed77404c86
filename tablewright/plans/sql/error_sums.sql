SELECT split, n, sse, ess, tss, mse, rmse
FROM $error_report
