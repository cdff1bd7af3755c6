from tests.support.fixtures import empty_dir, model, odd_dir, sample_dir, spark, work

__all__ = ["empty_dir", "model", "odd_dir", "sample_dir", "spark", "work"]
