"""DataFrame -> DataFrame operators: reports, preparation, profiling, sampling, merges."""
