"""DataFrame operators. Row-wise operators support both batch and streaming DataFrames."""
