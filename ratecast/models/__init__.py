"""Models that need more than one aggregation: random forests, pooled and robust fits, clustering, resampling."""
