SELECT *, yhat - y AS residual, baseline - y AS baseline_residual
FROM $fit_overlay
