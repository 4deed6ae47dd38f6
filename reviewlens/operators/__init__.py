"""DataFrame operators: counting, ranking, top-N, snapshots, sketches, publishing."""
