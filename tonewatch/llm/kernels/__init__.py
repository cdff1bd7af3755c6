"""Array kernels that run inside Spark tasks, always on a batch or tile of bounded size."""
