"""Fund performance: scorecards, peer benchmarks, J-curves, value bridges, fees and carried interest."""
