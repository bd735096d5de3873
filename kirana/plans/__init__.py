"""Views, analyses and reports over the star, plus their DuckDB test SQL."""
