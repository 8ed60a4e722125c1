"""The jobs: reports, integrity checks, transactions, layouts, generators."""
