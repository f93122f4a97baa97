"""DataFrame operators: snapshot selection, aggregation, statistics, reshaping, forecasting, data tests and export profiling."""
