SELECT split, n, baseline_sse, baseline_mse, baseline_rmse
FROM $error_report
