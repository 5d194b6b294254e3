"""Generic DataFrame operators for rollups, profiling, ranking, sampling, quantiles and AUC."""
